SELECT a.provider_id, t.code, COALESCE(a.program, 'null') AS program, a.status,
  CAST(a.start_time + INTERVAL 330 MINUTE AS DATE) AS dt,
  CAST(hour(a.start_time + INTERVAL 330 MINUTE) AS INTEGER) AS hr,
  COUNT(*) AS n,
  CAST(SUM(date_diff('minute', a.start_time, a.end_time)) AS BIGINT) AS mins
FROM appointments a
JOIN consult_types t ON t.id = a.type_id AND t.code IN ('SC', 'FU', 'RR', 'PQ')
WHERE a.deleted_at IS NULL
  AND CAST(a.start_time + INTERVAL 330 MINUTE AS DATE) BETWEEN DATE '2024-04-22' AND DATE '2024-04-28'
GROUP BY ALL
