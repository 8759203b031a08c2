-- Title grants of known members per year of a usable grant date and title name.
WITH parsed AS (
    SELECT g.ms_title_id,
           CASE WHEN regexp_full_match(g.granted_on, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN TRY_CAST(g.granted_on AS DATE) END AS date
    FROM ms_m_title AS g
    WHERE g.member_id IN (SELECT id FROM members)
)
SELECT CAST(year(p.date) AS INTEGER) AS year, t.name AS title, CAST(COUNT(*) AS BIGINT) AS count
FROM parsed AS p LEFT JOIN ms_title AS t ON t.id = p.ms_title_id
WHERE p.date IS NOT NULL
GROUP BY 1, 2
