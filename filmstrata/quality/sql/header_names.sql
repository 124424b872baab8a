SELECT
    rawName,
    safeName,
    CASE
        WHEN safeName = '_' THEN safeName
        WHEN NOT contains(safeName, '_') AND safeName <> upper(safeName)
            THEN lower(safeName[1]) || safeName[2:]
        ELSE regexp_extract_all(lower(safeName), '[^_]+')
            .list_transform(lambda piece, i: if(i = 1, piece, upper(piece[1]) || piece[2:]))
            .array_to_string('')
    END AS camelName,
    files,
    clashFiles
FROM (
    SELECT
        rawName,
        safeName,
        count(DISTINCT path) AS files,
        count(DISTINCT path) FILTER (clashes) AS clashFiles
    FROM ${csv_headers}
    WHERE path LIKE '%.csv'
    GROUP BY ALL
)
