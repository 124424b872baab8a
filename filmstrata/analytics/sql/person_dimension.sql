WITH credits AS (SELECT * FROM ${typed_credits} WHERE personId IS NOT NULL),
usual AS (
    SELECT personId, name
    FROM credits
    WHERE name IS NOT NULL
    GROUP BY personId, name
    QUALIFY row_number() OVER (PARTITION BY personId ORDER BY count(*) DESC, name) = 1
),
people AS (
    SELECT
        personId,
        count(DISTINCT name) AS spellings,
        count(DISTINCT id) AS titles,
        count(DISTINCT id) FILTER (role = 'DIRECTOR') AS directedTitles
    FROM credits
    GROUP BY personId
)
SELECT
    personId, name, spellings, titles, directedTitles,
    if(name IS NULL, 0, count(*) OVER (PARTITION BY name) - 1) AS namesakes
FROM people
LEFT JOIN usual USING (personId)
