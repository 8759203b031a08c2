WITH spans AS (
  SELECT id, member_id, fn_subscription_id, CAST(starts_on AS DATE) AS first,
         CASE WHEN ends_on IS NULL OR ends_on = '0000-00-00' THEN DATE '99999-12-31' ELSE TRY_CAST(ends_on AS DATE) END AS last
  FROM fn_m_subscription_term
  WHERE member_id IS NOT NULL AND fn_subscription_id IS NOT NULL
    AND regexp_full_match(starts_on, '\d{4}-\d\d-\d\d') AND TRY_CAST(starts_on AS DATE) IS NOT NULL
    AND (ends_on IS NULL OR ends_on = '0000-00-00' OR (regexp_full_match(ends_on, '\d{4}-\d\d-\d\d') AND TRY_CAST(ends_on AS DATE) >= TRY_CAST(starts_on AS DATE)))
), shared AS (
  SELECT a.id, a.member_id, a.fn_subscription_id, b.id AS other, greatest(a.first, b.first) AS since, least(a.last, b.last) AS until
  FROM spans a JOIN spans b ON a.member_id = b.member_id AND a.fn_subscription_id = b.fn_subscription_id AND a.id <> b.id AND a.first <= b.last AND b.first <= a.last
), fresh AS (
  SELECT *, greatest(since, coalesce(max(until) OVER (PARTITION BY id ORDER BY since, other ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) + 1, since)) AS new_since
  FROM shared
)
SELECT id, member_id, fn_subscription_id, count(*) AS overlaps, min(since) AS first_day,
       CASE WHEN max(until) < DATE '99999-12-31' THEN CAST(sum(greatest(0, date_diff('day', new_since, until) + 1)) AS BIGINT) END AS double_days
FROM fresh GROUP BY id, member_id, fn_subscription_id
