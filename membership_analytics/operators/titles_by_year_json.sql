-- The titles-by-year report as one document: each year, in order, mapped to seven one-entry
-- objects {title: grants} in list order.
WITH grants AS (
    SELECT CAST(year(TRY_CAST(g.granted_on AS DATE)) AS INTEGER) AS year, t.name AS title
    FROM ms_m_title AS g LEFT JOIN ms_title AS t ON t.id = g.ms_title_id
    WHERE g.member_id IN (SELECT id FROM members)
      AND regexp_full_match(g.granted_on, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
      AND TRY_CAST(g.granted_on AS DATE) IS NOT NULL
), span AS (
    SELECT least(COALESCE(MIN(year), year(current_date)), year(current_date)) AS first_year,
           year(current_date) AS last_year
    FROM grants
), listed(pos, title) AS (
    VALUES (0, 'Applicant'), (1, 'Affiliate'), (2, 'Associate'), (3, 'Fellow'),
           (4, 'Fellow & Life'), (5, 'Ordinary'), (6, 'Life')
), cells AS (
    SELECT CAST(y.year AS INTEGER) AS year, listed.pos, listed.title,
           (SELECT COUNT(*) FROM grants
            WHERE grants.year = y.year AND grants.title = listed.title) AS count
    FROM span, range(span.first_year, span.last_year + 1) AS y(year), listed
), years AS (
    SELECT year, list(MAP([title], [count]) ORDER BY pos) AS cells
    FROM cells GROUP BY year
)
SELECT CAST(to_json(map_from_entries(
           list({'k': CAST(year AS VARCHAR), 'v': cells} ORDER BY year))) AS VARCHAR) AS json
FROM years
