SELECT
    *,
    releaseYear // 10 * 10 AS decade,
    CASE
        WHEN runtimeMinutes >= 120 THEN '120+ min'
        WHEN runtimeMinutes >= 90 THEN '90–119 min'
        WHEN runtimeMinutes >= 60 THEN '60–89 min'
        WHEN runtimeMinutes IS NOT NULL THEN 'Under 1h'
        ELSE 'Unknown'
    END AS runtimeBucket
FROM ${silver_movies}
