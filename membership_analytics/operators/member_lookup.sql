-- Status and title history rows of the members who are lapsed now.
WITH wanted AS (
    SELECT member_id FROM ms_m_status
    WHERE ms_status_id = 10004 AND current = 1 AND comment <> 'Initial data import'
), status_rows AS (
    SELECT s.member_id, 'status' AS history,
           CASE WHEN regexp_full_match(substr(s.created_at, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN TRY_CAST(substr(s.created_at, 1, 10) AS DATE) END AS date,
           s.ms_status_id AS id, st.name
    FROM ms_m_status AS s LEFT JOIN ms_status AS st ON st.id = s.ms_status_id
), title_rows AS (
    SELECT g.member_id, 'title' AS history,
           CASE WHEN regexp_full_match(g.granted_on, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN TRY_CAST(g.granted_on AS DATE) END AS date,
           g.ms_title_id AS id, t.name
    FROM ms_m_title AS g LEFT JOIN ms_title AS t ON t.id = g.ms_title_id
), both_rows AS (
    SELECT * FROM status_rows UNION ALL SELECT * FROM title_rows
)
SELECT member_id, history, date, CAST(year(date) AS INTEGER) AS year, id, name
FROM both_rows
WHERE date IS NOT NULL
  AND member_id IN (SELECT id FROM members)
  AND member_id IN (SELECT member_id FROM wanted)
