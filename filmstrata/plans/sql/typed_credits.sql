SELECT
    nullif(trim(id, ' '), '') AS id,
    person.asBigint AS personId,
    nullif(trim(name, ' '), '') AS name,
    upper(trim(role, ' ')) AS role
FROM catalog_credits
LEFT JOIN ${number_readings} person ON person.text = person_id
