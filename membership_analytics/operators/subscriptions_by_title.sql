-- Subscription rows per type id and current counted title name of the member; rows of members
-- without such a title form the NULL title group.
WITH held AS (
    SELECT g.member_id, t.name AS title
    FROM ms_m_title AS g JOIN ms_title AS t ON t.id = g.ms_title_id
    WHERE g.current = 1 AND t.name <> 'Admin Member'
)
SELECT typ.name AS subscription, held.title, CAST(COUNT(*) AS BIGINT) AS count
FROM fn_m_subscription AS sub
LEFT JOIN held ON held.member_id = sub.member_id
LEFT JOIN fn_subscription AS typ ON typ.id = sub.fn_subscription_id
GROUP BY typ.id, typ.name, held.title
