WITH work AS (
    SELECT releaseYear, personId FROM ${silver_catalog} JOIN ${credited_people} ON id = catalogId
)
SELECT 'year' AS level, releaseYear AS period, count(DISTINCT personId) AS people
FROM work GROUP BY 2
UNION ALL SELECT 'decade', releaseYear // 10 * 10, count(DISTINCT personId) FROM work GROUP BY 2
UNION ALL SELECT 'total', NULL, count(DISTINCT personId) FROM work
