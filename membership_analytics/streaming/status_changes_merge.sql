-- The latest change of every row, unless that is a deletion.
SELECT row_id, change_id, member_id, ms_status_id, active, "current", comment, created_at, updated_at
FROM ms_m_status_change
QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY change_id DESC) = 1 AND deleted IS DISTINCT FROM 1
