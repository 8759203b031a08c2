-- Grants per (year, listed title) from the first grant year to the current year, zeros included.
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
), grid AS (
    SELECT CAST(y.year AS INTEGER) AS year, listed.pos, listed.title
    FROM span, range(span.first_year, span.last_year + 1) AS y(year), listed
)
SELECT grid.year, grid.title,
       CAST((SELECT COUNT(*) FROM grants WHERE grants.year = grid.year AND grants.title = grid.title)
            AS BIGINT) AS count
FROM grid
ORDER BY grid.year, grid.pos
