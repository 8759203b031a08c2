-- Dated, named title grants of known members, by member, grant date, then title id.
WITH parsed AS (
    SELECT g.*,
           CASE WHEN regexp_full_match(g.granted_on, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN TRY_CAST(g.granted_on AS DATE) END AS date
    FROM ms_m_title AS g
    WHERE g.member_id IN (SELECT id FROM members)
)
SELECT p.member_id, p.date, CAST(year(p.date) AS INTEGER) AS year, p.ms_title_id AS id, t.name
FROM parsed AS p
LEFT JOIN ms_title AS t ON t.id = p.ms_title_id
WHERE p.date IS NOT NULL
ORDER BY p.member_id, p.date, id NULLS FIRST
