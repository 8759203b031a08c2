-- Lapse events of known members (lapsed status, usable day, not the initial import's comment,
-- current or not) per year and the title of the member's latest grant on or before that day.
WITH events AS (
    SELECT s.member_id, TRY_CAST(substr(s.created_at, 1, 10) AS DATE) AS day
    FROM ms_m_status AS s
    WHERE s.member_id IN (SELECT id FROM members)
      AND s.ms_status_id = 10004 AND s.comment <> 'Initial data import'
      AND regexp_full_match(substr(s.created_at, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
      AND TRY_CAST(substr(s.created_at, 1, 10) AS DATE) IS NOT NULL
), grants AS (
    SELECT member_id, date, MAX(ms_title_id) AS title_id
    FROM (
        SELECT g.member_id, TRY_CAST(g.granted_on AS DATE) AS date, g.ms_title_id
        FROM ms_m_title AS g
        WHERE g.member_id IN (SELECT id FROM members)
          AND regexp_full_match(g.granted_on, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
          AND TRY_CAST(g.granted_on AS DATE) IS NOT NULL
    )
    GROUP BY member_id, date
), held AS (
    SELECT e.day, g.title_id
    FROM events AS e
    ASOF LEFT JOIN grants AS g ON e.member_id = g.member_id AND e.day >= g.date
)
SELECT CAST(year(held.day) AS INTEGER) AS year, t.name AS title, CAST(COUNT(*) AS BIGINT) AS count
FROM held LEFT JOIN ms_title AS t ON t.id = held.title_id
GROUP BY 1, 2
