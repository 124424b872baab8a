WITH counts(source, rawRows, movies, candidates, kept) AS (
    SELECT
        'catalog',
        count(*),
        count(*) FILTER (upper(trim(type, ' ')) = 'MOVIE'),
        (SELECT count(*) FROM ${catalog_candidates}),
        (SELECT count(*) FROM ${silver_catalog})
    FROM catalog_titles
    UNION ALL
    SELECT
        'ratings',
        count(*),
        count(*),
        (SELECT count(*) FROM ${ratings_candidates}),
        (SELECT count(*) FROM ${silver_ratings})
    FROM ratings_merged
)
SELECT
    source,
    rawRows,
    rawRows - movies AS notMovie,
    movies - candidates AS junkTitle,
    candidates - kept AS duplicates,
    kept
FROM counts
