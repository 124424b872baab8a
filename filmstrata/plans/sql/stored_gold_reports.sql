SELECT
    'titles_per_year' AS report,
    releaseYear::VARCHAR AS label,
    rank() OVER (ORDER BY releaseYear NULLS FIRST) AS place,
    titleCount,
    NULL::DOUBLE AS avgImdbRating
FROM ${titles_per_year}
UNION ALL
SELECT
    'top_directors',
    director,
    rank() OVER (ORDER BY titleCount DESC, avgImdbRating DESC NULLS LAST, director),
    titleCount,
    avgImdbRating
FROM ${top_directors}
UNION ALL
SELECT 'certification_counts', ageCertification, rank() OVER (ORDER BY -titleCount), titleCount, NULL
FROM ${certification_counts}
