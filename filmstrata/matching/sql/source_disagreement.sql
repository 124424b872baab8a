SELECT
    releaseYear,
    count(*) AS pairs,
    count(imdbScore + matchedRating) AS ratedPairs,
    avg(imdbScore) FILTER (matchedRating IS NOT NULL) AS meanCatalogScore,
    avg(matchedRating) FILTER (imdbScore IS NOT NULL) AS meanRating,
    avg(abs(imdbScore - matchedRating)) AS meanAbsGap,
    count(*) FILTER (runtimeMinutes <> matchedRuntime) AS runtimeConflicts
FROM ${linked_pairs}
WHERE matchedTitleNorm IS NOT NULL
GROUP BY releaseYear
