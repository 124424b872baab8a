-- Each file is cleaned on its own. A kept row comes from the first file that gives an equal one.
WITH all_titles AS MATERIALIZED ${bronze_titles},
all_credits AS MATERIALIZED ${bronze_credits},
all_ratings AS MATERIALIZED (SELECT *, fileYear AS file_year FROM ${bronze_ratings_merged}),
catalog_titles AS (FROM all_titles),
catalog_credits AS (FROM all_credits),
ratings_merged AS (FROM all_ratings),
title_files AS (
    SELECT kept.titleNorm, kept.releaseYear, min(path) AS titleFile
    FROM (SELECT DISTINCT fileName AS path FROM all_titles), LATERAL (
        WITH catalog_titles AS (FROM all_titles WHERE fileName = path) FROM ${catalog_candidates}
    ) own, (SELECT * EXCLUDE (director) FROM ${silver_catalog}) kept
    WHERE own IS NOT DISTINCT FROM kept
    GROUP BY ALL
),
director_files AS (
    SELECT kept.id AS catalogId, min(path) AS directorFile
    FROM (SELECT DISTINCT fileName AS path FROM all_credits), LATERAL (
        WITH catalog_credits AS (FROM all_credits WHERE fileName = path) FROM ${first_directors}
    ) own, ${first_directors} kept
    WHERE own IS NOT DISTINCT FROM kept
    GROUP BY ALL
),
ratings_files AS (
    SELECT kept.titleNorm, kept.releaseYear, min(path) AS ratingsFile
    FROM (SELECT DISTINCT fileName AS path FROM all_ratings), LATERAL (
        WITH ratings_merged AS (FROM all_ratings WHERE fileName = path) FROM ${ratings_candidates}
    ) own, ${silver_ratings} kept
    WHERE own IS NOT DISTINCT FROM kept
    GROUP BY ALL
)
SELECT
    p.titleNorm,
    p.releaseYear,
    matchedTitleNorm,
    matchedYear,
    p.catalogId,
    coalesce(matchedRating, imdbScore) AS imdbRating,
    coalesce(matchedVotes, p.imdbVotes) AS imdbVotes,
    titleFile,
    directorFile,
    ratingsFile,
    CASE WHEN matchedRating IS NOT NULL THEN 'ratings' WHEN imdbScore IS NOT NULL THEN 'catalog' END
        AS ratingFrom,
    CASE WHEN matchedVotes IS NOT NULL THEN 'ratings' WHEN p.imdbVotes IS NOT NULL THEN 'catalog' END
        AS votesFrom
FROM ${linked_pairs} p
LEFT JOIN title_files t
    ON t.titleNorm = p.titleNorm AND t.releaseYear IS NOT DISTINCT FROM p.releaseYear
LEFT JOIN director_files d ON d.catalogId = p.catalogId
LEFT JOIN ratings_files r
    ON r.titleNorm = matchedTitleNorm AND r.releaseYear IS NOT DISTINCT FROM matchedYear
