WITH movies AS (SELECT *, count(*) OVER (PARTITION BY decade) AS inDecade FROM ${movie_lists})
SELECT
    decade,
    genre,
    count(*) AS titleCount,
    count(*) / max(inDecade) AS decadeShare,
    avg(imdbRating) AS avgImdbRating
FROM (SELECT *, unnest(genreList) AS genre FROM movies)
GROUP BY decade, genre
