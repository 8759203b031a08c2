-- Every lapsed status row paired with every current title of the same member.
WITH lapsed AS (
    SELECT member_id, updated_at FROM ms_m_status
    WHERE ms_status_id = 10004 AND current = 1 AND comment <> 'Initial data import'
), held AS (
    SELECT g.member_id, t.name AS title
    FROM ms_m_title AS g JOIN ms_title AS t ON t.id = g.ms_title_id
    WHERE g.current = 1 AND t.name <> 'Admin Member'
)
SELECT held.title, lapsed.member_id, substr(lapsed.updated_at, 1, 4) AS lapsed_on
FROM lapsed JOIN held ON held.member_id = lapsed.member_id
