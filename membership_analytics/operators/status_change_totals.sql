WITH grants AS (
  SELECT member_id, CAST(granted_on AS DATE) AS day, max(ms_title_id) AS title_id
  FROM ms_m_title WHERE regexp_full_match(granted_on, '\d{4}-\d\d-\d\d') AND TRY_CAST(granted_on AS DATE) IS NOT NULL GROUP BY ALL
), changes AS (
  SELECT member_id, CAST(substr(created_at, 1, 10) AS DATE) AS day, ms_status_id
  FROM ms_m_status
  WHERE member_id IN (SELECT id FROM members) AND regexp_full_match(substr(created_at, 1, 10), '\d{4}-\d\d-\d\d') AND TRY_CAST(substr(created_at, 1, 10) AS DATE) IS NOT NULL
), held AS (
  SELECT c.member_id, CAST(year(c.day) AS INT) AS year, s.name AS status, t.name AS title
  FROM changes AS c ASOF LEFT JOIN grants AS g ON c.member_id = g.member_id AND c.day >= g.day
  LEFT JOIN ms_status AS s ON s.id = c.ms_status_id LEFT JOIN ms_title AS t ON t.id = g.title_id
)
SELECT year, status, title, grouping(year) = 1 AS all_years, grouping(status) = 1 AS all_statuses, grouping(title) = 1 AS all_titles,
       count(*) AS changes, count(DISTINCT member_id) AS members
FROM held GROUP BY CUBE (year, status, title) HAVING count(*) > 0
