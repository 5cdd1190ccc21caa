SELECT c.provider_id, t.code, COALESCE(c.program, 'any') AS program, MAX(c.duration_mins) AS mins
FROM type_configs c
JOIN consult_types t ON t.id = c.type_id AND t.code IN ('SC', 'FU', 'RR', 'PQ')
JOIN providers p ON p.id = c.provider_id AND p.is_physician = 1 AND p.deleted_at IS NULL
WHERE c.deleted_at IS NULL
GROUP BY ALL
