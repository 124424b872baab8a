WITH written AS (
    SELECT
        duration AS rawValue,
        trim(duration, ' ') AS bare,
        regexp_extract_all(bare, '[0-9]+').list_transform(lambda n: n::DOUBLE) AS numbers
    FROM ratings_merged
)
SELECT
    rawValue,
    try_cast(
        CASE
            WHEN regexp_full_match(bare, '[0-9]+m?') THEN numbers[1]
            WHEN regexp_full_match(bare, '[0-9]+h') THEN 60 * numbers[1]
            WHEN regexp_full_match(bare, '[0-9]+h[\t-\r ]*[0-9]+m')
                THEN 60 * numbers[1] + numbers[2]
        END AS INTEGER
    ) AS runtimeMinutes,
    count(*) AS rowCount
FROM written
GROUP BY ALL
