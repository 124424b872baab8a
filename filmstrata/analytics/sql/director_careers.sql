WITH movies AS (
    SELECT
        personId, releaseYear, imdbScore,
        releaseYear::BIGINT - lag(releaseYear) OVER (PARTITION BY personId ORDER BY releaseYear)
            AS gap
    FROM ${silver_catalog}
    JOIN (SELECT DISTINCT id, personId FROM ${typed_credits} WHERE role = 'DIRECTOR')
        ON id = catalogId
    WHERE personId IS NOT NULL
)
SELECT
    personId,
    count(*) AS movies,
    min(releaseYear) AS firstYear,
    max(releaseYear) AS lastYear,
    try_cast(nullif(max(gap), 0) AS INTEGER) AS longestGap,
    avg(imdbScore) AS avgImdbScore
FROM movies
GROUP BY personId
