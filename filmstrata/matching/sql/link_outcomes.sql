WITH ratings AS ${silver_ratings},
movies AS (
    SELECT
        releaseYear,
        imdbId IS NOT NULL AS hasId,
        EXISTS (FROM ratings r WHERE r.imdbId = c.imdbId) AS idHit,
        EXISTS (FROM ratings r WHERE r.titleNorm = c.titleNorm AND r.releaseYear = c.releaseYear)
            AS titleHit
    FROM ${silver_catalog} c
)
SELECT
    releaseYear,
    count(*) AS movies,
    count(*) FILTER (idHit) AS byId,
    count(*) FILTER (NOT hasId AND titleHit) AS byTitle,
    count(*) FILTER (hasId AND NOT idHit AND titleHit) AS idMissTitleHit,
    count(*) - byId - byTitle - idMissTitleHit AS unmatched,
    (byId + byTitle) / count(*) AS matchRate
FROM movies
GROUP BY releaseYear
