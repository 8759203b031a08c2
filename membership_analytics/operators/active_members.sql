-- Members with one status row that is status 1, active and current at once.
SELECT DISTINCT member_id
FROM ms_m_status
WHERE ms_status_id = 1 AND active = 1 AND current = 1 AND member_id IS NOT NULL
