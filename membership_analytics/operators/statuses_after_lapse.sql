-- Statuses that end a lapse: on the first later day on which the member has any other status.
WITH days AS (
    SELECT s.member_id, s.ms_status_id AS id, CAST(substr(s.created_at, 1, 10) AS DATE) AS day,
           COALESCE(bool_or(s.active = 1), false) AS active
    FROM ms_m_status AS s
    WHERE s.ms_status_id IS NOT NULL AND s.member_id IN (SELECT id FROM members)
      AND regexp_full_match(substr(s.created_at, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
      AND TRY_CAST(substr(s.created_at, 1, 10) AS DATE) IS NOT NULL
    GROUP BY ALL
),
ends AS (
    SELECT l.member_id, min(o.day) AS day
    FROM days AS l JOIN days AS o ON o.member_id = l.member_id AND o.id <> 10004 AND o.day > l.day
    WHERE l.id = 10004
    GROUP BY l.member_id, l.day
),
exits AS (SELECT DISTINCT d.* FROM days AS d JOIN ends USING (member_id, day) WHERE d.id <> 10004)
SELECT e.id AS status_id, s.name AS status, COUNT(*) AS exits,
       COUNT(*) FILTER (WHERE e.active) AS active_exits, COUNT(DISTINCT e.member_id) AS members
FROM exits AS e LEFT JOIN ms_status AS s ON s.id = e.id
GROUP BY e.id, s.name
