SELECT
    delivery,
    family,
    count(DISTINCT fileYear)::INTEGER AS yearsSeen,
    yearsSeen = 16 AS ready,
    min(modified_at) AS firstAt,
    if(ready, max(modified_at), NULL) AS readyAt
FROM ${delivered_files}
JOIN landing_files USING (path)
WHERE origin = 'ratings'
GROUP BY delivery, family
