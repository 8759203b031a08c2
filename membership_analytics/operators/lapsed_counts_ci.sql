-- The lapse report with comments and names compared ignoring case and trailing spaces;
-- each title group is labelled with its byte-wise smallest stored name.
WITH lapsed AS (
    SELECT member_id, TRY_CAST(substr(updated_at, 1, 4) AS INTEGER) AS lapsed_year
    FROM ms_m_status
    WHERE ms_status_id = 10004 AND current = 1
      AND lower(rtrim(comment)) <> lower(rtrim('Initial data import'))
), held AS (
    SELECT g.member_id, t.name AS title, lower(rtrim(t.name)) AS title_key
    FROM ms_m_title AS g JOIN ms_title AS t ON t.id = g.ms_title_id
    WHERE g.current = 1 AND lower(rtrim(t.name)) <> lower(rtrim('Admin Member'))
)
SELECT lapsed.lapsed_year, MIN(held.title) AS title, CAST(COUNT(*) AS BIGINT) AS count
FROM lapsed JOIN held ON held.member_id = lapsed.member_id
GROUP BY lapsed.lapsed_year, held.title_key
ORDER BY lapsed_year ASC NULLS FIRST, title ASC NULLS FIRST
