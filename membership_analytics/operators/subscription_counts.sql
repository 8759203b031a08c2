-- Subscription rows per type id (one NULL group for NULL or unknown keys), by name then count.
SELECT typ.name AS subscription,
       CAST(COUNT(*) AS BIGINT) AS count
FROM fn_m_subscription AS sub
LEFT JOIN fn_subscription AS typ ON typ.id = sub.fn_subscription_id
GROUP BY typ.id, typ.name
ORDER BY subscription ASC NULLS FIRST, count DESC
