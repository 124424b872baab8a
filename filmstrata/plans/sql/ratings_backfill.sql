WITH merged AS (SELECT *, regexp_extract(movie_link, 'tt[0-9]+') AS id FROM ratings_merged),
listed AS (SELECT *, regexp_extract(movie_link, 'tt[0-9]+') AS id FROM ratings_listing),
dates AS (
    SELECT
        regexp_extract(movie_link, 'tt[0-9]+') AS id,
        file_year,
        arg_min(release_date, try_strptime(trim(release_date, ' '), '%B %d, %Y')) AS release_date
    FROM ratings_details
    WHERE regexp_full_match(release_date, ' *[A-Za-z]+ [0-9]{1,2}, [0-9]{4} *')
    GROUP BY ALL
),
completed AS (
    FROM merged
    UNION ALL BY NAME
    FROM listed
    ANTI JOIN merged USING (id, file_year)
    LEFT JOIN dates USING (id, file_year)
    WHERE id <> ''
)
SELECT
    filled.*,
    CASE
        WHEN plain.titleNorm IS NULL THEN 'inserted'
        WHEN plain IS NOT DISTINCT FROM filled THEN 'unchanged'
        ELSE 'updated'
    END AS action
FROM (WITH ratings_merged AS (FROM completed) FROM ${silver_ratings}) filled
LEFT JOIN ${silver_ratings} plain
    ON plain.titleNorm = filled.titleNorm
    AND plain.releaseYear IS NOT DISTINCT FROM filled.releaseYear
