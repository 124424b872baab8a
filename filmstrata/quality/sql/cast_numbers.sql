WITH numbers AS ${number_readings}
SELECT
    id,
    released.asInt AS releaseYear,
    score.asDouble AS imdbScore,
    popularity.asDouble AS tmdbPopularity,
    otherScore.asDouble AS tmdbScore
FROM catalog_titles
LEFT JOIN numbers released ON released.text = release_year
LEFT JOIN numbers score ON score.text = imdb_score
LEFT JOIN numbers popularity ON popularity.text = tmdb_popularity
LEFT JOIN numbers otherScore ON otherScore.text = tmdb_score
