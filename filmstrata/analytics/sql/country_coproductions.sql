WITH involved AS MATERIALIZED (SELECT *, unnest(countryList) AS country FROM ${movie_lists})
SELECT
    a.country AS countryA,
    b.country AS countryB,
    count(*) AS titleCount,
    avg(a.imdbRating) AS avgImdbRating,
    min(a.releaseYear) AS firstYear,
    max(a.releaseYear) AS lastYear
FROM involved a
JOIN involved b ON a.movie = b.movie AND a.country < b.country
GROUP BY ALL
