WITH earlier AS (
    FROM landing_files WHERE modified_at <= (SELECT quantile_disc(modified_at, 0.5) FROM landing_files)
),
old_facts AS (WITH landing_files AS (FROM earlier) FROM ${landed_facts}),
old_movies AS (
    SELECT lower(title) AS titleNorm, releaseYear, list_sort(list(old_facts)) AS bag
    FROM old_facts
    GROUP BY ALL
)
SELECT
    facts.*,
    CASE
        WHEN bag IS NULL THEN 'inserted'
        WHEN bag IS NOT DISTINCT FROM
            list_sort(list(facts) OVER (PARTITION BY titleNorm, facts.releaseYear)) THEN 'unchanged'
        ELSE 'updated'
    END AS action
FROM ${landed_facts} facts
LEFT JOIN old_movies
    ON titleNorm = lower(title) AND old_movies.releaseYear IS NOT DISTINCT FROM facts.releaseYear
