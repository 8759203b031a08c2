-- Every subscription row with the id and name of its type; unknown keys keep NULLs.
SELECT sub.member_id,
       typ.id   AS subscription_id,
       typ.name AS subscription
FROM fn_m_subscription AS sub
LEFT JOIN fn_subscription AS typ ON typ.id = sub.fn_subscription_id
