WITH cells(tableName, columnName, wanted, text) AS (
    SELECT 'catalog_titles', 'release_year', 'int', release_year FROM catalog_titles
    UNION ALL SELECT 'catalog_titles', 'imdb_score', 'double', imdb_score FROM catalog_titles
    UNION ALL SELECT 'catalog_titles', 'tmdb_popularity', 'double', tmdb_popularity
    FROM catalog_titles
    UNION ALL SELECT 'catalog_titles', 'tmdb_score', 'double', tmdb_score FROM catalog_titles
    UNION ALL SELECT 'catalog_credits', 'person_id', 'bigint', person_id FROM catalog_credits
    UNION ALL SELECT 'ratings_merged', 'year', 'int', year FROM ratings_merged
    UNION ALL SELECT 'ratings_merged', 'rating', 'double', rating FROM ratings_merged
)
SELECT tableName, columnName, trim(text, ' ') AS badValue, count(*) AS rowCount
FROM cells
JOIN ${number_readings} USING (text)
WHERE trim(text, ' ') <> ''
    AND CASE wanted WHEN 'int' THEN asInt WHEN 'bigint' THEN asBigint ELSE asDouble END IS NULL
GROUP BY ALL
