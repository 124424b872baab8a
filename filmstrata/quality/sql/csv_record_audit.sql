WITH parsed AS ${csv_records}
SELECT
    f.path,
    coalesce(max(len(h.fields)), 0)::INTEGER AS headerFields,
    count(r.record) AS records,
    count(*) FILTER (len(r.fields) < len(h.fields)) AS shortRecords,
    count(*) FILTER (len(r.fields) > len(h.fields)) AS longRecords,
    count(*) FILTER (contains(r.record, chr(10))) AS multiLineRecords
FROM landing_files f
LEFT JOIN parsed h ON h.path = f.path AND h.number = 1
LEFT JOIN parsed r ON r.path = f.path AND r.number > 1
WHERE f.path LIKE '%.csv'
GROUP BY f.path
