-- Dated, named status events of known members, by member, created_at text, then status id.
WITH parsed AS (
    SELECT s.*,
           CASE WHEN regexp_full_match(substr(s.created_at, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN TRY_CAST(substr(s.created_at, 1, 10) AS DATE) END AS date
    FROM ms_m_status AS s
    WHERE s.member_id IN (SELECT id FROM members)
)
SELECT p.member_id, p.created_at, p.date, CAST(year(p.date) AS INTEGER) AS year,
       p.ms_status_id AS id, st.name
FROM parsed AS p
LEFT JOIN ms_status AS st ON st.id = p.ms_status_id
WHERE p.date IS NOT NULL
ORDER BY p.member_id, p.created_at, id NULLS FIRST
