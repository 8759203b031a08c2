-- Lapsed (status, title) pairs per lapse year and byte-exact title name.
WITH lapsed AS (
    SELECT member_id, TRY_CAST(substr(updated_at, 1, 4) AS INTEGER) AS lapsed_year
    FROM ms_m_status
    WHERE ms_status_id = 10004 AND current = 1 AND comment <> 'Initial data import'
), held AS (
    SELECT g.member_id, t.name AS title
    FROM ms_m_title AS g JOIN ms_title AS t ON t.id = g.ms_title_id
    WHERE g.current = 1 AND t.name <> 'Admin Member'
)
SELECT lapsed.lapsed_year, held.title, CAST(COUNT(*) AS BIGINT) AS count
FROM lapsed JOIN held ON held.member_id = lapsed.member_id
GROUP BY lapsed.lapsed_year, held.title
ORDER BY lapsed_year ASC NULLS FIRST, title ASC NULLS FIRST
