WITH days AS (
  SELECT DISTINCT t.member_id, CAST(t.starts_on AS DATE) AS first,
         CASE WHEN t.ends_on IS NULL OR t.ends_on = '0000-00-00' THEN DATE '99999-12-31' ELSE TRY_CAST(t.ends_on AS DATE) END AS last, t.id
  FROM fn_m_subscription_term t
  WHERE t.member_id IS NOT NULL AND regexp_full_match(t.starts_on, '\d{4}-\d\d-\d\d') AND TRY_CAST(t.starts_on AS DATE) IS NOT NULL
    AND (t.ends_on IS NULL OR t.ends_on = '0000-00-00' OR (regexp_full_match(t.ends_on, '\d{4}-\d\d-\d\d') AND TRY_CAST(t.ends_on AS DATE) >= TRY_CAST(t.starts_on AS DATE)))
), marked AS (
  SELECT *, CASE WHEN first - 1 <= max(last) OVER (PARTITION BY member_id ORDER BY first, id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) THEN 0 ELSE 1 END AS begins
  FROM days
), numbered AS (
  SELECT *, sum(begins) OVER (PARTITION BY member_id ORDER BY first, id ROWS UNBOUNDED PRECEDING) AS spell FROM marked
)
SELECT member_id, CAST(spell AS INT) AS spell, min(first) AS starts_on, nullif(max(last), DATE '99999-12-31') AS ends_on, count(*) AS terms
FROM numbered GROUP BY member_id, spell
