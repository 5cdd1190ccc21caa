SELECT id AS provider_id, name FROM providers
