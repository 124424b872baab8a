SELECT
    row_number() OVER (
        ORDER BY
            releaseYear NULLS FIRST, imdbRating DESC NULLS LAST, imdbVotes DESC NULLS LAST,
            title, catalogId NULLS FIRST
    ) AS position,
    releaseYear, imdbRating, imdbVotes, title, catalogId
FROM ${gold_movies}
