WITH present AS (SELECT path, split_part(path, '/', 1) AS delivery FROM landing_files),
expected AS (
    SELECT DISTINCT delivery || '/' || file AS path, delivery
    FROM present
    JOIN ${expected_files} ON origin = 'catalog' OR starts_with(path, delivery || '/ratings/')
)
SELECT *, 'missing' AS problem FROM (FROM expected EXCEPT FROM present)
UNION ALL
SELECT *, 'ignored' FROM (FROM present EXCEPT FROM expected)
