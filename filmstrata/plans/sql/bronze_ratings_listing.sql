SELECT
    field['title'] AS Title,
    field['year'] AS year,
    field['duration'] AS Duration,
    field['rating'] AS Rating,
    field['votes'] AS Votes,
    field['movie_link'] AS Movie_Link,
    fileYear,
    source,
    fileName
FROM ${loaded_records}
WHERE family = 'listing'
