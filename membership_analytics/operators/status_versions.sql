SELECT row_id, change_id, next_change_id, member_id, ms_status_id, active, current, comment, created_at, updated_at
FROM (SELECT *, lead(change_id) OVER (PARTITION BY row_id ORDER BY change_id) AS next_change_id FROM ms_m_status_change)
WHERE deleted IS DISTINCT FROM 1
