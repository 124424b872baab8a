WITH delivered AS ${delivered_files}
SELECT
    family, delivery, path AS fileName, 'clashing_headers' AS reason,
    to_json(list(rawName ORDER BY position))::VARCHAR AS clashingHeaders
FROM delivered
JOIN ${csv_headers} USING (path)
WHERE clashes
GROUP BY family, delivery, path
UNION ALL
SELECT family, delivery, delivery || '/' || file, 'missing_file', NULL
FROM (SELECT DISTINCT family, delivery FROM delivered)
JOIN ${expected_files} USING (family)
WHERE delivery || '/' || file NOT IN (SELECT path FROM delivered)
