-- Each title with each of its people, once.
SELECT DISTINCT id, personId FROM ${typed_credits} WHERE id IS NOT NULL AND personId IS NOT NULL
