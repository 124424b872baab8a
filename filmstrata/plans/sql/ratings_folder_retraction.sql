WITH others AS (SELECT * FROM ratings_merged WHERE file_year <> 2020),
remaining AS (WITH ratings_merged AS (FROM others) FROM ${silver_ratings})
SELECT
    r.title, s.titleNorm, s.releaseYear,
    r.runtimeMinutes, r.imdbRating, r.imdbVotes, r.imdbId, r.fileYear,
    if(r.titleNorm IS NULL, 'deleted', 'replaced') AS action
FROM ${silver_ratings} s
LEFT JOIN remaining r
    ON r.titleNorm = s.titleNorm AND r.releaseYear IS NOT DISTINCT FROM s.releaseYear
WHERE s.fileYear = 2020
