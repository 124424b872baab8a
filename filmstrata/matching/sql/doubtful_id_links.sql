WITH compared AS (
    SELECT
        *,
        -- DuckDB counts edits in bytes, so every letter of a pair is given one byte first.
        regexp_extract_all(strip_accents(titleNorm), '[\pL\pN]') AS letters,
        regexp_extract_all(strip_accents(matchedTitleNorm), '[\pL\pN]') AS matchedLetters,
        list_distinct(letters || matchedLetters) AS alphabet
    FROM ${linked_pairs}
    WHERE matchedTitleNorm IS NOT NULL
),
judged AS (
    SELECT
        *,
        (runtimeMinutes <> matchedRuntime OR abs(releaseYear::BIGINT - matchedYear) > 1)
        AND levenshtein(
            array_to_string([chr(list_position(alphabet, x)) FOR x IN letters], ''),
            array_to_string([chr(list_position(alphabet, x)) FOR x IN matchedLetters], '')
        ) > 2
        AND NOT list_has_any(
            regexp_extract_all(titleNorm, '[\pL\pM\pN]{4,}'),
            regexp_extract_all(matchedTitleNorm, '[\pL\pM\pN]{4,}')
        ) AS unrelated
    FROM compared
)
SELECT
    titleNorm,
    releaseYear,
    imdbId,
    count(*) AS links,
    count(*) FILTER (unrelated) AS conflicts,
    min(matchedTitleNorm) FILTER (unrelated) AS firstConflict
FROM judged
GROUP BY titleNorm, releaseYear, imdbId
HAVING conflicts > 0
