WITH titles AS (
    SELECT trim(id, ' ') AS id, count(*) AS titleRows FROM catalog_titles GROUP BY 1
),
credits AS (
    SELECT id, count(*) AS creditRows, count(*) FILTER (role = 'DIRECTOR') AS directors
    FROM ${typed_credits}
    GROUP BY id
)
SELECT
    id,
    CASE
        WHEN titleRows IS NULL THEN 'no_title'
        WHEN creditRows IS NULL THEN 'no_credits'
        ELSE 'no_director'
    END AS problem,
    coalesce(titleRows, 0) AS titleRows,
    coalesce(creditRows, 0) AS creditRows
FROM titles
FULL JOIN credits USING (id)
WHERE id <> '' AND (titleRows IS NULL OR creditRows IS NULL OR directors = 0)
