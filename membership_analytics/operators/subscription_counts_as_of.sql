-- Subscription terms in force today, per subscription type.
SELECT s.id AS subscription_id, s.name AS subscription, CAST(COUNT(*) AS BIGINT) AS count
FROM fn_m_subscription_term AS t
LEFT JOIN fn_subscription AS s ON s.id = t.fn_subscription_id
WHERE regexp_full_match(t.starts_on, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
  AND TRY_CAST(t.starts_on AS DATE) <= current_date
  AND (t.ends_on IS NULL OR t.ends_on = '0000-00-00'
       OR (regexp_full_match(t.ends_on, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
           AND TRY_CAST(t.ends_on AS DATE) >= current_date))
GROUP BY s.id, s.name
