SELECT
    field['person_id'] AS person_id,
    field['id'] AS id,
    field['name'] AS name,
    field['role'] AS role,
    source,
    fileName
FROM ${loaded_records}
WHERE family = 'credits'
