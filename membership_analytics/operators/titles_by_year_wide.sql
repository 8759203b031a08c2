-- The titles-by-year report with one row per year and one column per listed title.
SELECT year,
       CAST(SUM(CASE WHEN title = 'Applicant' THEN count END) AS BIGINT) AS "Applicant",
       CAST(SUM(CASE WHEN title = 'Affiliate' THEN count END) AS BIGINT) AS "Affiliate",
       CAST(SUM(CASE WHEN title = 'Associate' THEN count END) AS BIGINT) AS "Associate",
       CAST(SUM(CASE WHEN title = 'Fellow' THEN count END) AS BIGINT) AS "Fellow",
       CAST(SUM(CASE WHEN title = 'Fellow & Life' THEN count END) AS BIGINT) AS "Fellow & Life",
       CAST(SUM(CASE WHEN title = 'Ordinary' THEN count END) AS BIGINT) AS "Ordinary",
       CAST(SUM(CASE WHEN title = 'Life' THEN count END) AS BIGINT) AS "Life"
FROM titles_by_year
GROUP BY year
ORDER BY year
