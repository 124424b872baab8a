WITH records AS (SELECT path, count(*) - 1 AS n FROM ${csv_records} GROUP BY path),
loaded AS (SELECT fileName AS path, count(*) AS n FROM ${loaded_records} GROUP BY path),
reasons AS (SELECT delivery, family, max(reason) AS reason FROM ${bronze_rejections} GROUP BY ALL)
SELECT
    delivery,
    family AS dataset,
    count(*) AS files,
    coalesce(sum(records.n), 0)::BIGINT AS rawRows,
    coalesce(sum(loaded.n), 0)::BIGINT AS storedRows,
    rawRows - storedRows AS removedRows,
    CASE reason
        WHEN 'missing_file' THEN 'incomplete' WHEN 'clashing_headers' THEN 'clash' ELSE 'loaded'
    END AS outcome
FROM ${delivered_files}
LEFT JOIN records USING (path)
LEFT JOIN loaded USING (path)
LEFT JOIN reasons USING (delivery, family)
GROUP BY delivery, family, reason
