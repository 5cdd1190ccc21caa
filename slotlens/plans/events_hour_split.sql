WITH iv AS (
  SELECT user_id, ts AS s, ts + to_microseconds(CAST(trunc(value * 60000000) AS BIGINT)) AS e,
    CAST(ts AS DATE) AS d
  FROM events WHERE ts IS NOT NULL AND user_id IS NOT NULL AND value > 0
),
hours AS (SELECT CAST(range AS INTEGER) AS hr FROM range(24)),
parts AS (
  SELECT iv.user_id, hours.hr,
    GREATEST(epoch_us(LEAST(iv.e, CAST(iv.d AS TIMESTAMP) + to_hours(hours.hr + 1)))
           - epoch_us(GREATEST(iv.s, CAST(iv.d AS TIMESTAMP) + to_hours(hours.hr))), 0) AS us
  FROM iv CROSS JOIN hours
)
SELECT user_id, hr, SUM(us) / 60000000.0 AS minutes
FROM parts GROUP BY user_id, hr HAVING SUM(us) > 0
