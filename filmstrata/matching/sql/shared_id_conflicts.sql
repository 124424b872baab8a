SELECT
    imdbId,
    coalesce(c.rows, 0) AS catalogRows,
    coalesce(r.rows, 0) AS ratingsRows,
    coalesce(c.rows * (r.rows - 1), 0) AS extraGoldRows
FROM (SELECT imdbId, count(*) AS rows FROM ${silver_catalog} GROUP BY imdbId) c
FULL JOIN (SELECT imdbId, count(*) AS rows FROM ${silver_ratings} GROUP BY imdbId) r USING (imdbId)
WHERE imdbId <> '' AND (c.rows > 1 OR r.rows > 1)
