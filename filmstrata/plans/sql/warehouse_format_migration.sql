SELECT
    table_name, unnest(['orc', 'parquet']) AS table_format, row_count, 0::BIGINT AS unmatched_rows
FROM ${full_refresh}
