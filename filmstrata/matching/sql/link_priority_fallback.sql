SELECT
    c.titleNorm,
    c.releaseYear,
    c.catalogId,
    CASE
        WHEN c.imdbId = r.imdbId THEN 'id' WHEN r.titleNorm IS NULL THEN 'none' ELSE 'title_year'
    END AS route,
    r.titleNorm AS matchedTitleNorm,
    r.releaseYear AS matchedYear,
    coalesce(r.imdbRating, c.imdbScore) AS imdbRating,
    coalesce(r.imdbVotes, c.imdbVotes) AS imdbVotes
FROM ${silver_catalog} c
LEFT JOIN ${silver_ratings} r
    ON c.imdbId = r.imdbId OR (c.titleNorm = r.titleNorm AND c.releaseYear = r.releaseYear)
QUALIFY row_number() OVER (
    PARTITION BY c.titleNorm, c.releaseYear
    ORDER BY route, r.imdbVotes DESC NULLS LAST, r.titleNorm, r.releaseYear NULLS LAST
) = 1
