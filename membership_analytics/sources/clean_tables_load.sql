WITH judged AS (
  SELECT 'ms_m_status' AS source_table, member_id IN (SELECT id FROM members) AS known, ms_status_id IN (SELECT id FROM ms_status) AS typed,
         [created_at, updated_at] AS dates, row_number() OVER (PARTITION BY member_id, ms_status_id, active, current, comment, created_at, updated_at) AS copy
  FROM ms_m_status
  UNION ALL
  SELECT 'ms_m_title', member_id IN (SELECT id FROM members), ms_title_id IN (SELECT id FROM ms_title),
         [granted_on], row_number() OVER (PARTITION BY member_id, ms_title_id, granted_on, current)
  FROM ms_m_title
  UNION ALL
  SELECT 'fn_m_subscription', member_id IN (SELECT id FROM members), fn_subscription_id IN (SELECT id FROM fn_subscription), [], 1
  FROM fn_m_subscription
  UNION ALL
  SELECT 'fn_m_subscription_term', member_id IN (SELECT id FROM members), fn_subscription_id IN (SELECT id FROM fn_subscription),
         [starts_on, ends_on], row_number() OVER (PARTITION BY member_id, fn_subscription_id, starts_on, ends_on ORDER BY id)
  FROM fn_m_subscription_term
), dated AS (
  SELECT *, list_transform(dates, lambda d: CASE WHEN regexp_full_match(substr(d, 1, 10), '\d{4}-\d\d-\d\d') THEN TRY_CAST(substr(d, 1, 10) AS DATE) END) AS days
  FROM judged
)
SELECT source_table,
       CASE WHEN known IS NOT TRUE THEN 'unknown_member'
            WHEN typed IS NOT TRUE THEN 'unknown_type'
            WHEN len(list_filter(dates, lambda d, i: d IS NOT NULL AND substr(d, 1, 10) <> '0000-00-00' AND days[i] IS NULL)) > 0 THEN 'bad_date'
            WHEN source_table = 'fn_m_subscription_term' AND days[2] < days[1] THEN 'reversed'
            WHEN copy > 1 THEN 'repeated' END AS reason,
       count(*) AS count
FROM dated GROUP BY ALL
