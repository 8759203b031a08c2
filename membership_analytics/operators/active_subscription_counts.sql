-- Subscription counts per type over the subscriptions of currently active members.
WITH active AS (
    SELECT DISTINCT member_id FROM ms_m_status
    WHERE ms_status_id = 1 AND active = 1 AND current = 1
)
SELECT typ.name AS subscription,
       CAST(COUNT(*) AS BIGINT) AS count
FROM fn_m_subscription AS sub
LEFT JOIN fn_subscription AS typ ON typ.id = sub.fn_subscription_id
WHERE sub.member_id IN (SELECT member_id FROM active)
GROUP BY typ.id, typ.name
ORDER BY subscription ASC NULLS FIRST, count DESC
