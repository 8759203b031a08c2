-- Audit rows per (source table, problem) and the distinct members among them.
-- Reads the audit rows as integrity_audit.
SELECT source_table, problem,
       CAST(COUNT(*) AS BIGINT) AS count,
       CAST(COUNT(DISTINCT member_id) AS BIGINT) AS members
FROM integrity_audit
GROUP BY source_table, problem
