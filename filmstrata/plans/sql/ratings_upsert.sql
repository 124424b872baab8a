WITH earlier AS ${earlier_ratings},
stored AS (WITH ratings_merged AS (FROM earlier) FROM ${silver_ratings})
SELECT
    merged.*,
    CASE
        WHEN stored.titleNorm IS NULL THEN 'inserted'
        WHEN stored.fileYear = merged.fileYear THEN 'unchanged'
        ELSE 'updated'
    END AS action
FROM ${silver_ratings} merged
LEFT JOIN stored
    ON stored.titleNorm = merged.titleNorm
    AND stored.releaseYear IS NOT DISTINCT FROM merged.releaseYear
