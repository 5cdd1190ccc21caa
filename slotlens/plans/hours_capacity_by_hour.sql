WITH blk AS (
  SELECT b.*, p.name FROM appointment_blocks b
  JOIN providers p ON p.id = b.provider_id AND p.is_physician = 1 AND p.deleted_at IS NULL
  WHERE b.deleted_at IS NULL AND b.is_bookable = 1 AND b.start_time + INTERVAL 330 MINUTE >= TIMESTAMP '2024-03-06 00:00:00'
),
local_blocks AS (
  SELECT provider_id, start_time + INTERVAL 330 MINUTE AS ls, end_time + INTERVAL 330 MINUTE AS le,
    CAST(CAST(start_time + INTERVAL 330 MINUTE AS DATE) AS TIMESTAMP) AS day0
  FROM blk
),
parts AS (
  SELECT provider_id, h.hr,
    greatest(0, date_diff('minute', greatest(ls, day0 + to_hours(h.hr)), least(le, day0 + to_hours(h.hr + 1)))) AS m
  FROM local_blocks CROSS JOIN (SELECT range AS hr FROM range(24)) h
)
SELECT provider_id, hr, CAST(SUM(m) AS BIGINT) AS mins FROM parts GROUP BY ALL HAVING SUM(m) > 0
