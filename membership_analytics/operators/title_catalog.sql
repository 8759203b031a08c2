-- Every title as stored.
SELECT id, name FROM ms_title
