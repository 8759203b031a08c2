-- Current grants of a named title other than the administrative one.
SELECT grant_row.member_id, title.name AS title
FROM ms_m_title AS grant_row
JOIN ms_title AS title ON title.id = grant_row.ms_title_id
WHERE grant_row.current = 1 AND title.name <> 'Admin Member'
