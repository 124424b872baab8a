SELECT director, count(*) AS titleCount
FROM ${first_directors}
WHERE director IS NOT NULL
GROUP BY director
