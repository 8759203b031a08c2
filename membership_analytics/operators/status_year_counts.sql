-- Status events of known members per year of their usable day and status name.
WITH parsed AS (
    SELECT s.ms_status_id,
           CASE WHEN regexp_full_match(substr(s.created_at, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN TRY_CAST(substr(s.created_at, 1, 10) AS DATE) END AS date
    FROM ms_m_status AS s
    WHERE s.member_id IN (SELECT id FROM members)
)
SELECT CAST(year(p.date) AS INTEGER) AS year, st.name AS status, CAST(COUNT(*) AS BIGINT) AS count
FROM parsed AS p LEFT JOIN ms_status AS st ON st.id = p.ms_status_id
WHERE p.date IS NOT NULL
GROUP BY 1, 2
