WITH blk AS (
  SELECT b.*, p.name FROM appointment_blocks b
  JOIN providers p ON p.id = b.provider_id AND p.is_physician = 1 AND p.deleted_at IS NULL
  WHERE b.deleted_at IS NULL AND b.is_bookable = 1 AND b.start_time + INTERVAL 330 MINUTE >= TIMESTAMP '2024-03-06 00:00:00'
)
SELECT provider_id, dayofweek(CAST(start_time + INTERVAL 330 MINUTE AS DATE)) AS dow,
  CAST(SUM(date_diff('minute', start_time, end_time)) AS BIGINT) AS mins
FROM blk GROUP BY ALL
