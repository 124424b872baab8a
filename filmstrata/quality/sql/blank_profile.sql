WITH cells AS (
    SELECT 'catalog_titles' AS tableName, columnName, cell
    FROM catalog_titles UNPIVOT INCLUDE NULLS (cell FOR columnName IN (COLUMNS(*)))
    UNION ALL
    SELECT 'catalog_credits', columnName, cell
    FROM catalog_credits UNPIVOT INCLUDE NULLS (cell FOR columnName IN (COLUMNS(*)))
    UNION ALL
    SELECT 'ratings_merged', columnName, cell
    FROM ratings_merged UNPIVOT INCLUDE NULLS (cell FOR columnName IN (* EXCLUDE file_year))
    UNION ALL
    SELECT 'ratings_listing', columnName, cell
    FROM ratings_listing UNPIVOT INCLUDE NULLS (cell FOR columnName IN (* EXCLUDE file_year))
    UNION ALL
    SELECT 'ratings_details', columnName, cell
    FROM ratings_details UNPIVOT INCLUDE NULLS (cell FOR columnName IN (* EXCLUDE file_year))
)
SELECT
    tableName,
    columnName,
    count(*) AS rowCount,
    count(*) FILTER (cell IS NULL) AS nullCount,
    count(*) FILTER (trim(cell, ' ') = '') AS blankCount,
    count(*) FILTER (trim(cell, ' ') <> '' AND (cell LIKE ' %' OR cell LIKE '% ')) AS paddedCount,
    count(DISTINCT nullif(trim(cell, ' '), '')) AS distinctCount
FROM cells
GROUP BY ALL
