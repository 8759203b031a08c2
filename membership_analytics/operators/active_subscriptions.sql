-- Labelled subscription rows of members that are currently active.
WITH active AS (
    SELECT DISTINCT member_id FROM ms_m_status
    WHERE ms_status_id = 1 AND active = 1 AND current = 1
)
SELECT sub.member_id,
       typ.id   AS subscription_id,
       typ.name AS subscription
FROM fn_m_subscription AS sub
LEFT JOIN fn_subscription AS typ ON typ.id = sub.fn_subscription_id
WHERE sub.member_id IN (SELECT member_id FROM active)
