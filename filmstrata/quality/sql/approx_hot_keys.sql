WITH titles AS ${title_keys},
mentions AS (
    SELECT 'credit_title_id' AS field, trim(id, ' ') AS keyValue FROM catalog_credits
    UNION ALL
    SELECT 'catalog_title', titleNorm FROM catalog_titles t JOIN titles ON rawTitle = t.title
    UNION ALL
    SELECT 'ratings_title', titleNorm FROM ratings_merged r JOIN titles ON rawTitle = r.title
)
SELECT
    field,
    keyValue,
    (sum(count(*)) OVER (PARTITION BY field))::BIGINT AS fieldRows,
    count(*) AS estimate
FROM mentions
WHERE keyValue <> ''
GROUP BY field, keyValue
QUALIFY 200 * estimate >= fieldRows
