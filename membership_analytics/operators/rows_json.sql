-- The two subscription results and the lapse report, each as one {"Rows": [...]} document with
-- the rows in report order ({"Rows": null} when empty).
WITH subscriptions AS (
    SELECT typ.name AS subscription, COUNT(*) AS count
    FROM fn_m_subscription AS sub
    LEFT JOIN fn_subscription AS typ ON typ.id = sub.fn_subscription_id
    GROUP BY typ.id, typ.name
), active AS (
    SELECT typ.name AS subscription, COUNT(*) AS count
    FROM fn_m_subscription AS sub
    LEFT JOIN fn_subscription AS typ ON typ.id = sub.fn_subscription_id
    WHERE sub.member_id IN (SELECT member_id FROM ms_m_status
                            WHERE ms_status_id = 1 AND active = 1 AND current = 1)
    GROUP BY typ.id, typ.name
), lapsed AS (
    SELECT TRY_CAST(substr(s.updated_at, 1, 4) AS INTEGER) AS lapsed_year, t.name AS title,
           COUNT(*) AS count
    FROM ms_m_status AS s
    JOIN ms_m_title AS g ON g.member_id = s.member_id
    JOIN ms_title AS t ON t.id = g.ms_title_id
    WHERE s.ms_status_id = 10004 AND s.current = 1 AND s.comment <> 'Initial data import'
      AND g.current = 1 AND t.name <> 'Admin Member'
    GROUP BY 1, 2
)
SELECT 'subscription_counts' AS report,
       CAST(to_json({'Rows': (SELECT list({'Subscription': subscription, 'Count': count}
                                          ORDER BY subscription ASC NULLS FIRST, count DESC)
                              FROM subscriptions)}) AS VARCHAR) AS json
UNION ALL
SELECT 'active_subscription_counts',
       CAST(to_json({'Rows': (SELECT list({'Subscription': subscription, 'Count': count}
                                          ORDER BY subscription ASC NULLS FIRST, count DESC)
                              FROM active)}) AS VARCHAR)
UNION ALL
SELECT 'lapsed_counts',
       CAST(to_json({'Rows': (SELECT list({'LapsedYear': lapsed_year, 'Subscription': title,
                                           'Count': count}
                                          ORDER BY lapsed_year ASC NULLS FIRST, title ASC NULLS FIRST)
                              FROM lapsed)}) AS VARCHAR)
