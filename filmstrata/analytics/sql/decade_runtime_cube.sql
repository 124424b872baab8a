SELECT
    ['cell', 'decade', 'bucket', 'total'][grouping(decade, runtimeBucket) + 1] AS level,
    decade,
    runtimeBucket,
    count(*) AS titleCount,
    count(*) FILTER (hasImdbMatch) AS matchedCount,
    avg(imdbRating) AS avgImdbRating,
    try_cast(sum(imdbVotes) AS BIGINT) AS totalVotes
FROM ${gold_movies}
GROUP BY CUBE (decade, runtimeBucket)
