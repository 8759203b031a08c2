-- The four report documents of one run, as (report, document).
SELECT report, json AS document FROM rows_json
UNION ALL
SELECT 'titles_by_year' AS report, json AS document FROM titles_by_year_json
