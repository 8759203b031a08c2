-- Every member id.
SELECT id FROM members
