WITH RECURSIVE credited AS ${credited_people},
edges AS (
    SELECT 'p' || personId AS sender, 't' || id AS receiver FROM credited
    UNION ALL
    SELECT 't' || id, 'p' || personId FROM credited
),
nodes AS (SELECT sender AS node, count(*) AS degree FROM edges GROUP BY sender),
scores(step, node, degree, total, score) AS (
    SELECT 0, node, degree, count(*) OVER (), 1 / count(*) OVER () FROM nodes
    UNION ALL
    SELECT step + 1, receiver, count(*), total, 0.15::DOUBLE / total + 0.85 * sum(score / degree)
    FROM scores
    JOIN edges ON sender = node
    WHERE step < 10
    GROUP BY step, receiver, total
)
SELECT try_cast(node[2:] AS BIGINT) AS personId, degree AS titles, score
FROM scores
WHERE step = 10 AND node[1] = 'p'
