-- What each text in a numeric column is as an int, a bigint and a double.
WITH texts AS (
    SELECT unnest([release_year, imdb_score, tmdb_popularity, tmdb_score]) AS text
    FROM catalog_titles
    UNION SELECT person_id FROM catalog_credits
    UNION SELECT unnest([year, rating]) FROM ratings_merged
),
forms AS (
    SELECT
        text,
        trim(text, E' \t\n\f\r' || chr(11)) AS bare,
        regexp_full_match(bare, '[+-]?[0-9]+') AS isInteger,
        regexp_full_match(bare, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AS isDecimal
    FROM texts
)
SELECT
    text,
    if(isInteger, try_cast(bare AS INTEGER), NULL) AS asInt,
    if(isInteger, try_cast(bare AS BIGINT), NULL) AS asBigint,
    if(isDecimal AND isfinite(try_cast(bare AS DOUBLE)), try_cast(bare AS DOUBLE), NULL) AS asDouble
FROM forms
