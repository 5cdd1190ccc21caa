SELECT c.provider_id, COALESCE(c.program, 'any') AS program, MAX(c.duration_mins) AS mins
FROM type_configs c
JOIN consult_types t ON t.id = c.type_id AND t.code = 'TH'
JOIN providers p ON p.id = c.provider_id AND p.is_therapist = 1 AND p.deleted_at IS NULL
WHERE c.deleted_at IS NULL AND c.duration_mins > 0
GROUP BY ALL
