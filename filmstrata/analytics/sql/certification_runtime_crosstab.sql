SELECT
    ageCertification,
    count(*) FILTER (runtimeMinutes IS NULL) AS unknownRuntime,
    count(*) FILTER (runtimeMinutes < 60) AS under60,
    count(*) FILTER (runtimeMinutes BETWEEN 60 AND 89) AS from60,
    count(*) FILTER (runtimeMinutes BETWEEN 90 AND 119) AS from90,
    count(*) FILTER (runtimeMinutes >= 120) AS from120,
    count(*) AS titleCount,
    count(*) / sum(count(*)) OVER () AS share
FROM ${gold_movies}
GROUP BY ageCertification
