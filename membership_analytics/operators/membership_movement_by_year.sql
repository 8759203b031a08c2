-- Members of a year hold a term that covers its 31 December.
WITH terms AS (
    SELECT member_id,
           CASE WHEN regexp_full_match(starts_on, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN TRY_CAST(starts_on AS DATE) END AS first_day,
           CASE WHEN ends_on IS NULL OR ends_on = '0000-00-00' THEN DATE '9999-12-31'
                WHEN regexp_full_match(ends_on, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN TRY_CAST(ends_on AS DATE) END AS last_day
    FROM fn_m_subscription_term
    WHERE member_id IS NOT NULL
),
years AS (
    SELECT unnest(range((SELECT min(year(first_day)) FROM terms), year(current_date) + 1)) AS y
),
belongs AS (
    SELECT DISTINCT y, member_id
    FROM years JOIN terms ON make_date(y, 12, 31) BETWEEN first_day AND last_day
),
firsts AS (SELECT member_id, min(y) AS since FROM belongs GROUP BY member_id)
SELECT CAST(y AS INTEGER) AS year,
       (SELECT COUNT(*) FROM belongs AS b WHERE b.y = years.y - 1) AS opening,
       (SELECT COUNT(*) FROM firsts AS f WHERE f.since = years.y) AS joined,
       (SELECT COUNT(*) FROM belongs AS b JOIN firsts AS f USING (member_id)
        WHERE b.y = years.y AND f.since < b.y
          AND (b.y - 1, b.member_id) NOT IN (SELECT (p.y, p.member_id) FROM belongs AS p)) AS returned,
       (SELECT COUNT(*) FROM belongs AS b
        WHERE b.y = years.y - 1
          AND (b.y + 1, b.member_id) NOT IN (SELECT (p.y, p.member_id) FROM belongs AS p)) AS left_members,
       (SELECT COUNT(*) FROM belongs AS b WHERE b.y = years.y) AS closing
FROM years
WHERE y >= (SELECT min(since) FROM firsts)
