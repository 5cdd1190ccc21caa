WITH blk AS (
  SELECT b.*, p.name FROM appointment_blocks b
  JOIN providers p ON p.id = b.provider_id AND p.is_physician = 1 AND p.deleted_at IS NULL
  WHERE b.deleted_at IS NULL AND b.is_bookable = 1 AND b.start_time + INTERVAL 330 MINUTE >= TIMESTAMP '2024-03-06 00:00:00'
)
SELECT b.provider_id, CAST(b.start_time + INTERVAL 330 MINUTE AS DATE) AS dt,
  CASE WHEN t.code = 'SC' THEN 'SC' ELSE 'RPT' END AS typ,
  MAX(CASE WHEN m.offline_location_id IS NOT NULL THEN 1 ELSE 0 END) AS has_off,
  MAX(CASE WHEN m.online_location_id IS NOT NULL THEN 1 ELSE 0 END) AS has_on
FROM blk b
JOIN block_type_maps m ON m.appointment_block_id = b.id AND m.deleted_at IS NULL
JOIN consult_types t ON t.id = m.consultation_type_id AND t.code IN ('SC', 'FU', 'RR', 'PQ')
GROUP BY ALL
