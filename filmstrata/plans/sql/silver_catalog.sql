-- DuckDB sorts nulls last in both directions.
SELECT c.*, d.director
FROM ${catalog_candidates} c
LEFT JOIN ${first_directors} d ON d.id = c.catalogId
QUALIFY row_number() OVER (
    PARTITION BY titleNorm, releaseYear
    ORDER BY
        imdbScore DESC, imdbVotes DESC, catalogId, imdbId, title, runtimeMinutes, ageCertification,
        genres, productionCountries, tmdbScore, tmdbPopularity, showType, description
) = 1
