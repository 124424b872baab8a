SELECT
    field['id'] AS id,
    field['title'] AS title,
    field['type'] AS type,
    field['description'] AS description,
    field['release_year'] AS release_year,
    field['age_certification'] AS age_certification,
    field['runtime'] AS runtime,
    field['genres'] AS genres,
    field['production_countries'] AS production_countries,
    field['imdb_id'] AS imdb_id,
    field['imdb_score'] AS imdb_score,
    field['imdb_votes'] AS imdb_votes,
    field['tmdb_popularity'] AS tmdb_popularity,
    field['tmdb_score'] AS tmdb_score,
    source,
    fileName
FROM ${loaded_records}
WHERE family = 'titles'
