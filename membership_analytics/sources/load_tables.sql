-- Row count of each of the seven membership tables.
SELECT 'members' AS "table", CAST(COUNT(*) AS BIGINT) AS rows FROM members
UNION ALL SELECT 'fn_subscription', COUNT(*) FROM fn_subscription
UNION ALL SELECT 'fn_m_subscription', COUNT(*) FROM fn_m_subscription
UNION ALL SELECT 'ms_status', COUNT(*) FROM ms_status
UNION ALL SELECT 'ms_m_status', COUNT(*) FROM ms_m_status
UNION ALL SELECT 'ms_title', COUNT(*) FROM ms_title
UNION ALL SELECT 'ms_m_title', COUNT(*) FROM ms_m_title
