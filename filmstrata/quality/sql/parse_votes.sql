WITH written AS (
    SELECT imdb_votes AS rawValue FROM catalog_titles UNION ALL SELECT votes FROM ratings_merged
),
parts AS (
    SELECT
        rawValue,
        replace(trim(rawValue, ' '), ',', '') AS bare,
        regexp_extract(bare, '^([0-9]+(\.[0-9]+)?)[KkMm]?$', 1) AS number,
        CASE upper(bare[-1]) WHEN 'K' THEN 1000 WHEN 'M' THEN 1000000 ELSE 1 END AS factor
    FROM written
)
SELECT
    rawValue,
    try_cast(trunc(try_cast(number AS DOUBLE) * factor) AS BIGINT) AS votes,
    try_cast(trunc(try_cast(number AS DECIMAL(31, 12)) * factor) AS BIGINT) AS exactVotes,
    count(*) AS rowCount
FROM parts
GROUP BY ALL
