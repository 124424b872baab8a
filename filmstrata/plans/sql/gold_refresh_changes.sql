WITH earlier AS ${earlier_ratings},
weighted AS (
    SELECT *, 1 AS weight FROM ${gold_movies}
    UNION ALL
    SELECT *, -1 FROM (WITH ratings_merged AS (FROM earlier) FROM ${gold_movies})
)
SELECT
    catalogId, title, releaseYear, imdbRating, imdbVotes, hasImdbMatch,
    sum(weight)::BIGINT AS delta
FROM weighted
GROUP BY ALL
HAVING delta <> 0
