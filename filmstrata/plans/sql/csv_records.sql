-- Every record of every landed file, numbered from 1 for the header.
WITH files AS (
    SELECT
        path,
        regexp_extract_all(regexp_replace(content, '^\x{FEFF}', ''), '("[^"]*"|[^"\n])+')
            .list_transform(lambda line: regexp_replace(line, '\r$', ''))
            .list_filter(lambda line: line <> '') AS records
    FROM landing_files
),
records AS (
    SELECT path, generate_subscripts(records, 1) AS number, unnest(records) AS record FROM files
)
SELECT
    *,
    regexp_extract_all(record || ',', '("[^"]*"|[^",])*,').list_transform(
        lambda field: nullif(if(field[1] = '"', replace(field[2:-3], '""', '"'), field[:-2]), '')
    ) AS fields
FROM records
