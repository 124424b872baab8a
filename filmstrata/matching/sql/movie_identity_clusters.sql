WITH RECURSIVE mentions AS (
    SELECT DISTINCT titleNorm, releaseYear, nullif(imdbId, '') AS id
    FROM (FROM ${catalog_candidates} UNION ALL BY NAME FROM ${ratings_candidates})
    WHERE releaseYear IS NOT NULL
),
ties AS (
    SELECT DISTINCT a.id AS one, b.id AS other
    FROM mentions a JOIN mentions b USING (titleNorm, releaseYear)
),
reachable(id, other) AS (
    SELECT id, id FROM mentions
    UNION
    SELECT id, ties.other FROM reachable JOIN ties ON ties.one = reachable.other
),
clustered AS (
    SELECT titleNorm, releaseYear, min(other) AS clusterId
    FROM mentions LEFT JOIN reachable USING (id)
    GROUP BY ALL
)
SELECT *, if(clusterId IS NULL, 1, count(*) OVER (PARTITION BY clusterId)) AS clusterSize
FROM clustered
