WITH q AS (
  SELECT * FROM roster_slots rs
  WHERE rs.type_id IN (1, 2)
    AND CAST(rs.start_time + INTERVAL 330 MINUTE AS DATE) BETWEEN DATE '2024-04-22' AND DATE '2024-04-28'
    AND rs.is_realized = 1 AND rs.overlaps_non_bookable_block = 0
    AND ((rs.is_booked = 1 AND rs.overlaps_other_booked_type = 0)
      OR (rs.available_for_booking = 1 AND ((rs.type_id = 1 AND rs.in_repeat_boundary = 0)
                                        OR (rs.type_id = 2 AND rs.in_repeat_boundary = 1))))
),
maps AS (
  SELECT DISTINCT appointment_block_id, COALESCE(offline_location_id, online_location_id) AS loc
  FROM block_type_maps WHERE deleted_at IS NULL
),
per_start AS (
  SELECT provider_id, CASE WHEN type_id = 1 THEN 'SC' ELSE 'RPT' END AS typ, start_time,
    MAX(date_diff('minute', start_time, end_time)) AS dur, MAX(is_booked) AS is_booked
  FROM q
  WHERE EXISTS (SELECT 1 FROM maps m WHERE m.appointment_block_id = q.block_id AND m.loc = q.location_id)
  GROUP BY ALL
)
SELECT provider_id, CAST(start_time + INTERVAL 330 MINUTE AS DATE) AS dt,
  CAST(hour(start_time + INTERVAL 330 MINUTE) AS INTEGER) AS hr, typ, dur,
  COUNT(*) AS slots, CAST(SUM(is_booked) AS BIGINT) AS booked
FROM per_start GROUP BY ALL
