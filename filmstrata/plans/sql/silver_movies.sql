SELECT
    catalogId, title, releaseYear, runtimeMinutes, ageCertification, director,
    genres, productionCountries, showType, imdbId,
    coalesce(matchedRating, imdbScore) AS imdbRating,
    coalesce(matchedVotes, imdbVotes) AS imdbVotes,
    tmdbPopularity, tmdbScore,
    matchedId IS NOT NULL AS hasImdbMatch
FROM ${linked_pairs}
