-- Each catalog movie with each ratings row that it links to, or with nulls.
SELECT
    c.*,
    r.titleNorm AS matchedTitleNorm,
    r.releaseYear AS matchedYear,
    r.runtimeMinutes AS matchedRuntime,
    r.imdbRating AS matchedRating,
    r.imdbVotes AS matchedVotes,
    r.imdbId AS matchedId
FROM ${silver_catalog} c
LEFT JOIN ${silver_ratings} r
    ON c.imdbId = r.imdbId
    OR (c.imdbId IS NULL AND c.titleNorm = r.titleNorm AND c.releaseYear = r.releaseYear)
