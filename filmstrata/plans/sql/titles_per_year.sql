SELECT releaseYear, count(*) AS titleCount
FROM ${gold_movies}
GROUP BY ALL
ORDER BY releaseYear NULLS FIRST
