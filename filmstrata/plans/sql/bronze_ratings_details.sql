SELECT
    field['movie_link'] AS Movie_Link,
    field['release_date'] AS release_date,
    fileYear,
    source,
    fileName
FROM ${loaded_records}
WHERE family = 'details'
