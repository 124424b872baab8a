WITH written AS (
    SELECT
        age_certification AS rawValue,
        upper(coalesce(rawValue, '')).regexp_replace('[\t-\r ]', '', 'g').replace('_', '-') AS code
    FROM catalog_titles
)
SELECT
    rawValue,
    CASE code
        WHEN 'PG13' THEN 'PG-13' WHEN 'TVMA' THEN 'TV-MA' WHEN 'NC17' THEN 'NC-17' WHEN '' THEN 'NR'
        ELSE code
    END AS ageCertification,
    count(*) AS rowCount
FROM written
GROUP BY ALL
