SELECT id, personId, name AS director
FROM ${typed_credits}
WHERE id IS NOT NULL AND role = 'DIRECTOR'
QUALIFY row_number() OVER (PARTITION BY id ORDER BY personId NULLS LAST, name NULLS LAST) = 1
