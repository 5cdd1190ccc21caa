SELECT a.provider_id,
  CASE WHEN t.code = 'SC' THEN 'SC' ELSE 'RPT' END AS typ,
  CASE WHEN a.mode = 'offline' THEN 'Offline' ELSE 'Online' END AS channel,
  COALESCE(a.program, 'unattributed') AS program,
  a.status,
  CASE WHEN a.updated_at > a.start_time THEN 1 ELSE 0 END AS uas,
  COUNT(*) AS n
FROM appointments a
JOIN consult_types t ON t.id = a.type_id AND t.code IN ('SC', 'FU', 'RR', 'PQ')
WHERE a.deleted_at IS NULL AND CAST(a.start_time + INTERVAL 330 MINUTE AS DATE) = DATE '2024-04-25'
GROUP BY ALL
