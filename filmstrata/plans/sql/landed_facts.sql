-- The fact table, built from the landed files.
WITH catalog_titles AS MATERIALIZED ${bronze_titles},
catalog_credits AS MATERIALIZED ${bronze_credits},
ratings_merged AS MATERIALIZED (SELECT *, fileYear AS file_year FROM ${bronze_ratings_merged})
FROM ${gold_movies}
