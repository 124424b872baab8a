WITH files AS (
    SELECT
        delivery, family, fileYear,
        coalesce(list(lower(safeName) ORDER BY position) FILTER (position > 0), []) AS names
    FROM ${delivered_files}
    LEFT JOIN ${csv_headers} USING (path)
    WHERE origin = 'ratings'
    GROUP BY delivery, family, fileYear
),
compared AS (
    SELECT
        later.family, later.fileYear, later.names AS newNames, prior.names AS oldNames,
        unnest(list_distinct(later.names || prior.names)) AS columnName
    FROM files later
    JOIN files prior
        ON prior.delivery = later.delivery
        AND prior.family = later.family
        AND prior.fileYear = later.fileYear - 1
)
SELECT
    family, fileYear, columnName,
    CASE
        WHEN NOT list_contains(oldNames, columnName) THEN 'added'
        WHEN NOT list_contains(newNames, columnName) THEN 'dropped'
        ELSE 'moved'
    END AS change,
    count(*) AS deliveries
FROM compared
WHERE list_position(oldNames, columnName) IS DISTINCT FROM list_position(newNames, columnName)
GROUP BY ALL
