SELECT releaseYear, count(*) AS listings, count(DISTINCT titleNorm) AS titleCount
FROM ${catalog_candidates}
GROUP BY releaseYear
