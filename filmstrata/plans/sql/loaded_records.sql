-- The records that reach the raw tables, each as a map from lower-case column name to value.
SELECT
    family,
    map(names, list_resize(fields, len(names))) AS field,
    fileYear,
    origin || '_' || family || '_csv' AS source,
    path AS fileName
FROM ${delivered_files} delivered
ANTI JOIN ${bronze_rejections} rejected USING (family, delivery)
JOIN (
    SELECT path, list(lower(safeName) ORDER BY position) AS names FROM ${csv_headers} GROUP BY path
) USING (path)
JOIN ${csv_records} USING (path)
WHERE number > 1
