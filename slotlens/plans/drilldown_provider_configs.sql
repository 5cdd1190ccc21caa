SELECT c.provider_id, t.code, COALESCE(c.program, 'any') AS program, c.duration_mins AS mins
FROM type_configs c
JOIN consult_types t ON t.id = c.type_id AND t.code IN ('SC', 'FU', 'RR', 'PQ')
WHERE c.deleted_at IS NULL
