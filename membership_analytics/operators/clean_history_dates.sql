-- Title grants whose granted_on is exactly a valid yyyy-MM-dd date, with that date and its year.
WITH parsed AS (
    SELECT *,
           CASE WHEN regexp_full_match(granted_on, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN TRY_CAST(granted_on AS DATE) END AS date
    FROM ms_m_title
)
SELECT member_id, ms_title_id, granted_on, current, date, CAST(year(date) AS INTEGER) AS year
FROM parsed
WHERE date IS NOT NULL
