SELECT
    k.title,
    k.titleNorm,
    y.releaseYear,
    d.runtimeMinutes,
    score.asDouble AS imdbRating,
    v.votes AS imdbVotes,
    regexp_extract(nullif(trim(r.movie_link, ' '), ''), 'tt[0-9]+') AS imdbId,
    r.file_year AS fileYear
FROM ratings_merged r
JOIN ${title_keys} k ON k.rawTitle = r.title AND NOT k.junk
JOIN ${release_years} y
    ON y.rawDate IS NOT DISTINCT FROM r.release_date AND y.rawYear IS NOT DISTINCT FROM r.year
LEFT JOIN ${parse_durations} d ON d.rawValue = r.duration
LEFT JOIN ${parse_votes} v ON v.rawValue = r.votes
LEFT JOIN ${number_readings} score ON score.text = r.rating
