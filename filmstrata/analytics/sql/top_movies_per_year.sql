WITH movies AS (
    SELECT DISTINCT ON (title, releaseYear) *
    FROM ${gold_movies}
    WHERE releaseYear IS NOT NULL AND imdbRating IS NOT NULL AND imdbVotes >= 1000
    ORDER BY imdbRating DESC, imdbVotes DESC
)
SELECT
    releaseYear,
    (row_number() OVER (PARTITION BY releaseYear ORDER BY imdbRating DESC, imdbVotes DESC, title))
        ::INTEGER AS place,
    title,
    imdbRating,
    imdbVotes
FROM movies
QUALIFY place <= 10
