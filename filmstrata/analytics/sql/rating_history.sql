WITH yearly AS (
    SELECT regexp_extract(movie_link, 'tt[0-9]+') AS imdbId, file_year, max(asDouble) AS imdbRating
    FROM ratings_merged
    JOIN ${number_readings} ON text = rating
    WHERE imdbId <> '' AND asDouble IS NOT NULL
    GROUP BY ALL
),
runs AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY imdbId ORDER BY file_year)
        - row_number() OVER (PARTITION BY imdbId, imdbRating ORDER BY file_year) AS run
    FROM yearly
)
SELECT
    imdbId,
    min(file_year) AS fromYear,
    lead(min(file_year)) OVER (PARTITION BY imdbId ORDER BY min(file_year)) AS toYear,
    imdbRating,
    count(*) AS folders
FROM runs
GROUP BY imdbId, imdbRating, run
