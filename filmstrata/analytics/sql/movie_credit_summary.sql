WITH people AS (
    SELECT id, role, personId, min(name) AS name
    FROM ${typed_credits}
    WHERE personId IS NOT NULL
    GROUP BY ALL
)
SELECT
    titleNorm, releaseYear, catalogId,
    count(*) FILTER (role = 'ACTOR') AS actorCount,
    count(*) FILTER (role = 'DIRECTOR') AS directorCount,
    string_agg(name, '; ' ORDER BY personId) FILTER (role = 'DIRECTOR') AS directors
FROM ${silver_catalog}
LEFT JOIN people ON id = catalogId
GROUP BY ALL
