-- Contradictions between a member's present status and the terms in force today.
WITH in_force AS (
    SELECT member_id, COUNT(*) AS terms
    FROM fn_m_subscription_term
    WHERE CASE WHEN regexp_full_match(starts_on, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
               THEN TRY_CAST(starts_on AS DATE) END <= current_date
      AND (ends_on IS NULL OR ends_on = '0000-00-00'
           OR CASE WHEN regexp_full_match(ends_on, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                   THEN TRY_CAST(ends_on AS DATE) END >= current_date)
      AND member_id IS NOT NULL
    GROUP BY member_id
),
active AS (
    SELECT DISTINCT member_id FROM ms_m_status
    WHERE ms_status_id = 1 AND active = 1 AND "current" = 1 AND member_id IS NOT NULL
),
lapsed AS (SELECT DISTINCT member_id FROM ms_m_status WHERE ms_status_id = 10004 AND "current" = 1)
SELECT member_id, 'active_without_subscription' AS problem, 0 AS terms
FROM active ANTI JOIN in_force USING (member_id)
UNION ALL
SELECT member_id, 'lapsed_with_subscription', terms
FROM in_force SEMI JOIN lapsed USING (member_id) ANTI JOIN active USING (member_id)
UNION ALL
SELECT member_id, 'unknown_member', terms
FROM in_force WHERE member_id NOT IN (SELECT id FROM members WHERE id IS NOT NULL)
