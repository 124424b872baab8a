SELECT
    (logged_at AT TIME ZONE 'UTC')::DATE AS logDate,
    count(*) AS entries,
    count(*) FILTER (status = 'started') AS started,
    count(*) FILTER (status = 'loaded') AS loaded,
    count(*) FILTER (status = 'failed') AS failed
FROM (SELECT DISTINCT * FROM load_log)
GROUP BY ALL
