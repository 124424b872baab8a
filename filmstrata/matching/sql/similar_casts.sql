WITH casts AS (
    SELECT *, count(*) OVER (PARTITION BY id) AS size FROM ${credited_people} QUALIFY size >= 5
)
SELECT
    a.id AS idA,
    b.id AS idB,
    count(*) AS sharedPeople,
    count(*) / (a.size + b.size - count(*)) AS similarity
FROM casts a
JOIN casts b ON a.personId = b.personId AND a.id < b.id
GROUP BY a.id, b.id, a.size, b.size
HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
