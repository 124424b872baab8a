WITH links AS (
    SELECT 'listing' AS family, file_year, movie_link FROM ratings_listing
    UNION ALL SELECT 'details', file_year, movie_link FROM ratings_details
    UNION ALL SELECT 'merged', file_year, movie_link FROM ratings_merged
),
ids AS (SELECT *, nullif(regexp_extract(movie_link, 'tt[0-9]+'), '') AS id FROM links)
SELECT
    file_year AS fileYear,
    count(DISTINCT id) FILTER (family = 'listing') AS listingIds,
    count(DISTINCT id) FILTER (family = 'details') AS detailsIds,
    count(DISTINCT id) FILTER (family = 'merged') AS mergedIds,
    count(DISTINCT id) - mergedIds AS missingFromMerged,
    count(DISTINCT id) - count(DISTINCT id) FILTER (family <> 'merged') AS onlyInMerged,
    count(*) - count(id) AS rowsWithoutId
FROM ids
GROUP BY file_year
