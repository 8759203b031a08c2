-- Returns from lapse per year: an active status day strictly after a lapsed status day of the
-- same known member, with no active status day from that lapse day on before it.
WITH days AS (
    SELECT DISTINCT s.member_id,
           CASE s.ms_status_id WHEN 10004 THEN 'lapsed' WHEN 1 THEN 'active' END AS kind,
           CASE WHEN regexp_full_match(substr(s.created_at, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN TRY_CAST(substr(s.created_at, 1, 10) AS DATE) END AS day
    FROM ms_m_status AS s
    WHERE s.ms_status_id IN (1, 10004) AND s.member_id IN (SELECT id FROM members)
),
returns AS (
    SELECT a.member_id, a.day
    FROM days AS a
    WHERE a.kind = 'active' AND a.day IS NOT NULL
      AND EXISTS (
          SELECT 1 FROM days AS l
          WHERE l.member_id = a.member_id AND l.kind = 'lapsed' AND l.day < a.day
            AND NOT EXISTS (
                SELECT 1 FROM days AS b
                WHERE b.member_id = a.member_id AND b.kind = 'active'
                  AND b.day >= l.day AND b.day < a.day
            )
      )
)
SELECT CAST(year(day) AS INTEGER) AS year,
       CAST(COUNT(DISTINCT member_id) AS BIGINT) AS members,
       CAST(COUNT(*) AS BIGINT) AS reinstatements
FROM returns
GROUP BY 1
