WITH years AS (
    SELECT
        releaseYear,
        count(*) AS titleCount,
        median(imdbRating) AS medianRating,
        median(runtimeMinutes::DOUBLE) AS medianRuntime
    FROM ${gold_movies}
    WHERE releaseYear IS NOT NULL
    GROUP BY ALL
)
SELECT
    y.releaseYear,
    y.titleCount,
    (sum(y.titleCount) OVER (ORDER BY y.releaseYear))::BIGINT AS cumulativeCount,
    y.titleCount - coalesce(prior.titleCount, 0) AS changeFromPrevious,
    y.medianRating,
    y.medianRuntime
FROM years y
LEFT JOIN years prior ON prior.releaseYear = y.releaseYear::BIGINT - 1
