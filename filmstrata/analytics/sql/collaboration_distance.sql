WITH RECURSIVE credited AS ${credited_people},
origin AS (
    SELECT personId
    FROM ${typed_credits}
    WHERE role = 'DIRECTOR' AND id IS NOT NULL AND personId IS NOT NULL
    GROUP BY personId
    ORDER BY count(DISTINCT id) DESC, personId
    LIMIT 1
),
reached(personId, distance) USING KEY (personId) AS (
    SELECT personId, 0 FROM origin
    UNION ALL
    SELECT DISTINCT personId, distance + 1
    FROM (SELECT DISTINCT id, distance FROM reached JOIN credited USING (personId))
    JOIN credited USING (id)
    WHERE personId NOT IN (SELECT personId FROM recurring.reached)
)
SELECT personId, distance
FROM (SELECT DISTINCT personId FROM credited)
LEFT JOIN reached USING (personId)
