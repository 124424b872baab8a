WITH totals AS (
    SELECT
        director,
        count(*) AS titleCount,
        sum((imdbRating::DECIMAL(24, 6) * 1000000)::HUGEINT) AS millionths,
        nullif(count(imdbRating), 0) AS rated
    FROM ${gold_movies}
    WHERE director IS NOT NULL
    GROUP BY ALL
)
SELECT
    director,
    titleCount,
    sign(millionths) * ((abs(millionths) + 5000 * rated) // (10000 * rated)) / 100 AS avgImdbRating
FROM totals
ORDER BY titleCount DESC, avgImdbRating DESC NULLS LAST, director
LIMIT 20
