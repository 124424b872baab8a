-- The fact rows, numbered, with their genres and countries as lists.
SELECT
    row_number() OVER () AS movie,
    *,
    regexp_extract_all(genres, '''(?s)(.*?)''', 1)
        .list_filter(lambda item: item <> '').list_distinct() AS genreList,
    regexp_extract_all(productionCountries, '''(?s)(.*?)''', 1)
        .list_filter(lambda item: item <> '').list_distinct() AS countryList
FROM ${gold_movies}
