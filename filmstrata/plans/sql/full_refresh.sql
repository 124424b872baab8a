WITH catalog_titles AS ${bronze_titles},
catalog_credits AS ${bronze_credits},
ratings_merged AS (SELECT *, fileYear AS file_year FROM ${bronze_ratings_merged})
SELECT 'bronze.' || table_name AS table_name, row_count FROM ${bronze_row_counts}
UNION ALL
SELECT table_name, row_count FROM ${refresh_restart}
