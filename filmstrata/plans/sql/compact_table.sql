SELECT person_id, id, name, role FROM catalog_credits
