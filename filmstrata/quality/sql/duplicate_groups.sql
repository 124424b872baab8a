WITH candidates AS (
    SELECT 'catalog' AS source, titleNorm, releaseYear, imdbId, imdbScore AS score
    FROM ${catalog_candidates}
    UNION ALL
    SELECT 'ratings', titleNorm, releaseYear, imdbId, imdbRating FROM ${ratings_candidates}
)
SELECT
    source, titleNorm, releaseYear,
    count(*) AS candidates,
    count(DISTINCT imdbId) FILTER (imdbId <> '') AS distinctImdbIds,
    min(score) AS lowestScore,
    max(score) AS highestScore
FROM candidates
GROUP BY ALL
HAVING count(*) > 1
