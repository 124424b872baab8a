SELECT origin || '_' || family || '_raw' AS table_name, count(fileName) AS row_count
FROM (SELECT DISTINCT origin, family FROM ${expected_files})
LEFT JOIN ${loaded_records} USING (family)
GROUP BY ALL
