-- Each member's last status row up to the end of a year decides where they are counted in it.
WITH history AS (
    SELECT member_id, created_at, ms_status_id,
           year(CASE WHEN regexp_full_match(substr(created_at, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                     THEN TRY_CAST(substr(created_at, 1, 10) AS DATE) END) AS y
    FROM ms_m_status
    WHERE member_id IN (SELECT id FROM members)
),
years AS (SELECT unnest(range((SELECT min(y) FROM history), year(current_date) + 1)) AS year),
standing AS (
    SELECT year, member_id, ms_status_id
    FROM years JOIN history ON y <= year
    QUALIFY row_number() OVER (
        PARTITION BY year, member_id ORDER BY created_at DESC, ms_status_id DESC NULLS LAST) = 1
)
SELECT CAST(year AS INTEGER) AS year, name AS status, COUNT(*) AS count
FROM standing LEFT JOIN ms_status ON id = ms_status_id
GROUP BY ALL
