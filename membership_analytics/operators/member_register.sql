WITH since AS (
  SELECT member_id, min(TRY_CAST(substr(created_at, 1, 10) AS DATE)) AS day
  FROM ms_m_status WHERE regexp_full_match(substr(created_at, 1, 10), '\d{4}-\d\d-\d\d') GROUP BY member_id
), statuses AS (
  SELECT member_id, list_sort(list(DISTINCT s.name)) AS names FROM ms_m_status JOIN ms_status AS s ON s.id = ms_status_id
  WHERE current = 1 AND s.name IS NOT NULL GROUP BY member_id
), titles AS (
  SELECT member_id, list_sort(list(DISTINCT t.name)) AS names FROM ms_m_title JOIN ms_title AS t ON t.id = ms_title_id
  WHERE current = 1 AND t.name <> 'Admin Member' GROUP BY member_id
), subscriptions AS (
  SELECT member_id, list_sort(list(DISTINCT f.name)) AS names FROM fn_m_subscription_term JOIN fn_subscription AS f ON f.id = fn_subscription_id
  WHERE f.name IS NOT NULL AND regexp_full_match(starts_on, '\d{4}-\d\d-\d\d') AND TRY_CAST(starts_on AS DATE) <= current_date
    AND (ends_on IS NULL OR ends_on = '0000-00-00' OR (regexp_full_match(ends_on, '\d{4}-\d\d-\d\d') AND TRY_CAST(ends_on AS DATE) >= current_date))
  GROUP BY member_id
)
SELECT m.id, since.day AS member_since, coalesce(statuses.names, []) AS statuses, coalesce(titles.names, []) AS titles, coalesce(subscriptions.names, []) AS subscriptions
FROM members AS m LEFT JOIN since ON since.member_id = m.id LEFT JOIN statuses ON statuses.member_id = m.id
LEFT JOIN titles ON titles.member_id = m.id LEFT JOIN subscriptions ON subscriptions.member_id = m.id
