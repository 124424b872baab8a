SELECT
    archive_id AS archiveId,
    first(archive_id) OVER (PARTITION BY content ORDER BY received_at, archive_id)
        AS firstArchiveId,
    octet_length(content) AS bytes
FROM landing_archives
QUALIFY archiveId <> firstArchiveId
