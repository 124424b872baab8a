SELECT *
FROM ${ratings_candidates}
QUALIFY row_number() OVER (
    PARTITION BY titleNorm, releaseYear
    ORDER BY
        imdbRating DESC NULLS LAST, imdbVotes DESC NULLS LAST,
        imdbId NULLS LAST, fileYear, title, runtimeMinutes NULLS LAST
) = 1
