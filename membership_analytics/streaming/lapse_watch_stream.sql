WITH days AS (
  SELECT DISTINCT member_id, ms_status_id, CAST(substr(created_at, 1, 10) AS DATE) AS day
  FROM ms_m_status
  WHERE ms_status_id IN (1, 10004) AND member_id IN (SELECT id FROM members)
    AND regexp_full_match(substr(created_at, 1, 10), '\d{4}-\d\d-\d\d') AND TRY_CAST(substr(created_at, 1, 10) AS DATE) IS NOT NULL
)
SELECT member_id, day AS lapsed_on, day + 90 AS due_on
FROM days AS lapse
WHERE ms_status_id = 10004 AND day + 90 < current_date
  AND NOT EXISTS (FROM days AS r WHERE r.member_id = lapse.member_id AND r.ms_status_id = 1 AND r.day > lapse.day AND r.day <= lapse.day + 90)
