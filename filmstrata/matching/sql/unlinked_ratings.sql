SELECT r.*
FROM ${silver_ratings} r
ANTI JOIN ${linked_pairs} p
    ON p.matchedTitleNorm = r.titleNorm AND p.matchedYear IS NOT DISTINCT FROM r.releaseYear
