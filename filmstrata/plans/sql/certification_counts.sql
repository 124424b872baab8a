SELECT ageCertification, count(*) AS titleCount
FROM ${gold_movies}
GROUP BY ALL
ORDER BY titleCount DESC, ageCertification
