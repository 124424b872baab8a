WITH chosen AS (
    SELECT id, personId AS directorId, count(*) OVER (PARTITION BY personId) AS directed
    FROM ${first_directors}
)
SELECT
    directorId,
    personId AS actorId,
    count(DISTINCT id) AS sharedTitles,
    sharedTitles / max(directed) AS directorShare
FROM chosen
JOIN ${typed_credits} USING (id)
WHERE role = 'ACTOR' AND personId <> directorId
GROUP BY directorId, personId
HAVING sharedTitles >= 2
