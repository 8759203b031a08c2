-- One row per input row on which a strict run stops, under the first problem that applies.
WITH sub_rows AS (
    SELECT 'fn_m_subscription' AS source_table, s.member_id, 'missing_name' AS problem
    FROM fn_m_subscription AS s LEFT JOIN fn_subscription AS f ON f.id = s.fn_subscription_id
    WHERE f.name IS NULL
), holders AS (
    SELECT DISTINCT g.member_id
    FROM ms_m_title AS g JOIN ms_title AS t ON t.id = g.ms_title_id
    WHERE g.current = 1 AND t.name <> 'Admin Member'
), status_rows AS (
    SELECT 'ms_m_status' AS source_table, s.member_id,
           CASE
             WHEN s.member_id IN (SELECT id FROM members) AND s.created_at IS NULL THEN 'null_date'
             WHEN s.member_id IN (SELECT id FROM members) AND st.name IS NULL THEN 'missing_name'
             WHEN s.member_id IN (SELECT id FROM members)
                  AND substr(s.created_at, 1, 10) <> '0000-00-00'
                  AND NOT COALESCE(regexp_full_match(substr(s.created_at, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                                   AND TRY_CAST(substr(s.created_at, 1, 10) AS DATE) IS NOT NULL, FALSE)
               THEN 'malformed_date'
             WHEN s.ms_status_id = 10004 AND s.current = 1 AND s.comment <> 'Initial data import'
                  AND s.updated_at IS NULL AND s.member_id IN (SELECT member_id FROM holders)
               THEN 'null_lapse_year'
           END AS problem
    FROM ms_m_status AS s LEFT JOIN ms_status AS st ON st.id = s.ms_status_id
), title_rows AS (
    SELECT 'ms_m_title' AS source_table, g.member_id,
           CASE
             WHEN g.granted_on IS NULL THEN 'null_date'
             WHEN t.name IS NULL THEN 'missing_name'
             WHEN g.granted_on <> '0000-00-00'
                  AND NOT COALESCE(regexp_full_match(g.granted_on, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                                   AND TRY_CAST(g.granted_on AS DATE) IS NOT NULL, FALSE)
               THEN 'malformed_date'
           END AS problem
    FROM ms_m_title AS g LEFT JOIN ms_title AS t ON t.id = g.ms_title_id
    WHERE g.member_id IN (SELECT id FROM members)
)
SELECT * FROM sub_rows
UNION ALL SELECT * FROM status_rows WHERE problem IS NOT NULL
UNION ALL SELECT * FROM title_rows WHERE problem IS NOT NULL
