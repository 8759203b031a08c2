-- Known members per status name among current status rows; unknown status ids name NULL.
SELECT st.name AS status, CAST(COUNT(DISTINCT s.member_id) AS BIGINT) AS members
FROM ms_m_status AS s
LEFT JOIN ms_status AS st ON st.id = s.ms_status_id
WHERE s.current = 1 AND s.member_id IN (SELECT id FROM members)
GROUP BY st.name
