SELECT 'silver.catalog_movies' AS table_name, 1 AS built_in_run, count(*) AS row_count
FROM ${silver_catalog}
UNION ALL SELECT 'silver.ratings_movies', 1, count(*) FROM ${silver_ratings}
UNION ALL SELECT 'silver.movies', 2, count(*) FROM ${silver_movies}
UNION ALL SELECT 'gold.movies', 2, count(*) FROM ${gold_movies}
