-- The files of a complete delivery.
SELECT
    'catalog' AS origin, family, NULL::INTEGER AS fileYear, 'catalog/' || family || '.csv' AS file
FROM (VALUES ('titles'), ('credits')) families(family)
UNION ALL
SELECT 'ratings', family, y::INTEGER, 'ratings/' || y || '/' || stem || '_' || y || '.csv'
FROM range(2010, 2026) years(y), (
    VALUES
        ('listing', 'movies'),
        ('details', 'advanced_movies_details'),
        ('merged', 'merged_movies_data')
) families(family, stem)
