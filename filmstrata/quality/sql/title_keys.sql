WITH written AS (
    SELECT
        title AS rawTitle,
        trim(regexp_replace(title, '^[\t-\r ]*[0-9]+\.[\t-\r ]*', ''), ' ') AS cleaned,
        count(*) AS rowCount
    FROM (SELECT title FROM catalog_titles UNION ALL SELECT title FROM ratings_merged)
    WHERE title IS NOT NULL
    GROUP BY title
)
SELECT
    rawTitle,
    if(cleaned IN ('', '[]'), NULL, cleaned) AS title,
    lower(title) AS titleNorm,
    title IS NULL AS junk,
    rowCount
FROM written
