-- Current lapsed status rows that the initial data import did not create (byte-exact test).
SELECT member_id, updated_at
FROM ms_m_status
WHERE ms_status_id = 10004 AND current = 1 AND comment <> 'Initial data import'
