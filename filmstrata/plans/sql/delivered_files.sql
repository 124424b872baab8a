-- The landed files that belong to a family.
SELECT path, split_part(path, '/', 1) AS delivery, origin, family, fileYear
FROM landing_files
JOIN ${expected_files} ON file = regexp_extract(path, '(?s)/(.*)', 1)
