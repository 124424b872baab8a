WITH delivered AS (
    SELECT family FROM ${delivered_files} JOIN ${csv_records} USING (path) WHERE number > 1
),
loaded AS (SELECT family FROM ${loaded_records})
SELECT *, rawRows - storedRows AS removedRows
FROM (
    SELECT
        dataset,
        (SELECT count(*) FROM delivered WHERE family = dataset) AS rawRows,
        (SELECT count(*) FROM loaded WHERE family = dataset) AS storedRows
    FROM (VALUES ('titles'), ('credits')) datasets(dataset)
)
