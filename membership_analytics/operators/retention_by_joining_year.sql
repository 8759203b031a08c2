SELECT joining_year, anniversary, at_risk, kept, product(kept / at_risk) OVER (PARTITION BY joining_year ORDER BY anniversary) AS retention
FROM (
  SELECT year(starts_on) AS joining_year, CAST(n AS INT) AS anniversary, count(*) AS at_risk,
         count(*) FILTER (WHERE ends_on IS NULL OR ends_on >= starts_on + to_years(CAST(n AS INT))) AS kept
  FROM membership_spells, range(1, 200) AS years(n)
  WHERE spell = 1 AND starts_on + to_years(CAST(n AS INT)) <= current_date
    AND (n = 1 OR ends_on IS NULL OR ends_on >= starts_on + to_years(CAST(n - 1 AS INT)))
  GROUP BY ALL
)
