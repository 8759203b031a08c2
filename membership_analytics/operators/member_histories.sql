-- One row per member with status events (by created_at text, id) and title grants (by date, id)
-- nested as arrays of (date, year, id, name); members without rows get empty arrays.
WITH status_rows AS (
    SELECT s.member_id, s.created_at, s.ms_status_id AS id, st.name,
           CASE WHEN regexp_full_match(substr(s.created_at, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN TRY_CAST(substr(s.created_at, 1, 10) AS DATE) END AS date
    FROM ms_m_status AS s LEFT JOIN ms_status AS st ON st.id = s.ms_status_id
), title_rows AS (
    SELECT g.member_id, g.ms_title_id AS id, t.name,
           CASE WHEN regexp_full_match(g.granted_on, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN TRY_CAST(g.granted_on AS DATE) END AS date
    FROM ms_m_title AS g LEFT JOIN ms_title AS t ON t.id = g.ms_title_id
), status_lists AS (
    SELECT member_id,
           list({'date': date, 'year': CAST(year(date) AS INTEGER), 'id': id, 'name': name}
                ORDER BY created_at ASC NULLS FIRST, id ASC NULLS FIRST) AS events
    FROM status_rows WHERE date IS NOT NULL GROUP BY member_id
), title_lists AS (
    SELECT member_id,
           list({'date': date, 'year': CAST(year(date) AS INTEGER), 'id': id, 'name': name}
                ORDER BY date ASC NULLS FIRST, id ASC NULLS FIRST) AS events
    FROM title_rows WHERE date IS NOT NULL GROUP BY member_id
)
SELECT m.id,
       COALESCE(sl.events, CAST([] AS STRUCT(date DATE, year INTEGER, id BIGINT, name VARCHAR)[]))
           AS status_history,
       COALESCE(tl.events, CAST([] AS STRUCT(date DATE, year INTEGER, id BIGINT, name VARCHAR)[]))
           AS title_history
FROM members AS m
LEFT JOIN status_lists AS sl ON sl.member_id = m.id
LEFT JOIN title_lists AS tl ON tl.member_id = m.id
