-- Every header field of every landed file, with its safe name.
WITH fields AS (
    SELECT path, generate_subscripts(fields, 1) AS position, unnest(fields) AS field
    FROM ${csv_records}
    WHERE number = 1
),
named AS (
    SELECT
        path,
        position,
        coalesce(field, '_c' || (position - 1)) AS rawName,
        regexp_replace(rawName, '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g')
            .regexp_replace('[\t\n\r]', '', 'g')
            .regexp_replace('[\W_]+', '_', 'g')
            .regexp_replace('^([0-9])', 'c_\1')
            .regexp_replace('^$', 'col_unnamed') AS safeName
    FROM fields
)
SELECT *, count(*) OVER (PARTITION BY path, lower(safeName)) > 1 AS clashes
FROM named
