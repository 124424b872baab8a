WITH written AS (
    SELECT
        release_date AS rawDate,
        year AS rawYear,
        trim(release_date, ' ') AS bare,
        try_strptime(bare, '%B %d, %Y') AS parsed,
        coalesce(
            regexp_full_match(bare, '[A-Za-z]+ [0-9]{1,2}, [0-9]{4}')
            AND lower(split_part(bare, ' ', 1)) = lower(monthname(parsed)),
            false
        ) AS fromDate
    FROM ratings_merged
)
SELECT
    rawDate,
    rawYear,
    if(fromDate, year(parsed)::INTEGER, asInt) AS releaseYear,
    fromDate,
    count(*) AS rowCount
FROM written
LEFT JOIN ${number_readings} ON text = rawYear
GROUP BY ALL
