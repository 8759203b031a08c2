-- The earliest usable grant year of a known member, capped at the current year.
WITH years AS (
    SELECT year(TRY_CAST(g.granted_on AS DATE)) AS year
    FROM ms_m_title AS g
    WHERE g.member_id IN (SELECT id FROM members)
      AND regexp_full_match(g.granted_on, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
)
SELECT CAST(least(COALESCE(MIN(year), year(current_date)), year(current_date)) AS INTEGER) AS year
FROM years
