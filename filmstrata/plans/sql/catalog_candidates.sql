WITH numbers AS ${number_readings}
SELECT
    nullif(trim(t.id, ' '), '') AS catalogId,
    k.title,
    k.titleNorm,
    trim(t.type, ' ') AS showType,
    nullif(trim(t.description, ' '), '') AS description,
    released.asInt AS releaseYear,
    c.ageCertification,
    CASE WHEN regexp_full_match(t.runtime, ' *[0-9]+ *') THEN try_cast(t.runtime AS INTEGER) END
        AS runtimeMinutes,
    nullif(trim(t.genres, ' '), '') AS genres,
    nullif(trim(t.production_countries, ' '), '') AS productionCountries,
    nullif(trim(t.imdb_id, ' '), '') AS imdbId,
    score.asDouble AS imdbScore,
    v.votes AS imdbVotes,
    popularity.asDouble AS tmdbPopularity,
    otherScore.asDouble AS tmdbScore
FROM catalog_titles t
JOIN ${title_keys} k ON k.rawTitle = t.title AND NOT k.junk
JOIN ${certification_codes} c ON c.rawValue IS NOT DISTINCT FROM t.age_certification
LEFT JOIN ${parse_votes} v ON v.rawValue = t.imdb_votes
LEFT JOIN numbers released ON released.text = t.release_year
LEFT JOIN numbers score ON score.text = t.imdb_score
LEFT JOIN numbers popularity ON popularity.text = t.tmdb_popularity
LEFT JOIN numbers otherScore ON otherScore.text = t.tmdb_score
WHERE upper(trim(t.type, ' ')) = 'MOVIE'
