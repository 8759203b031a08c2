-- Pairs of titles by the date of a member's first grant of each.
WITH dated AS (
    SELECT member_id, name,
           CASE WHEN regexp_full_match(granted_on, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN TRY_CAST(granted_on AS DATE) END AS day
    FROM ms_m_title JOIN ms_title ON id = ms_title_id
    WHERE name IS NOT NULL AND member_id IN (SELECT id FROM members)
),
held AS (SELECT member_id, name, min(day) AS day FROM dated WHERE day IS NOT NULL GROUP BY member_id, name),
holders AS (SELECT name, COUNT(*) AS n FROM held GROUP BY name)
SELECT a.name AS from_title, b.name AS to_title, COUNT(*) AS members,
       COUNT(*) / any_value(n) AS share,
       median(b.day - a.day) AS median_days
FROM held AS a
JOIN held AS b ON a.member_id = b.member_id AND a.day < b.day
JOIN holders ON holders.name = a.name
GROUP BY a.name, b.name
