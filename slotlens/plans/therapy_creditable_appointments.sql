WITH creditable AS (
  SELECT a.id AS appt_id, a.provider_id, a.start_time + INTERVAL 330 MINUTE AS appt_start,
    CASE WHEN a.mode = 'offline' THEN 'Offline' ELSE 'Online' END AS appt_channel,
    CASE WHEN a.status = 'COMPLETED' THEN 'COMPLETED' ELSE 'No Show' END AS appt_final_status
  FROM appointments a
  JOIN providers p ON p.id = a.provider_id AND p.deleted_at IS NULL AND p.is_therapist = 1
  WHERE a.deleted_at IS NULL AND a.type_id = 5 AND a.start_time + INTERVAL 330 MINUTE >= TIMESTAMP '2024-03-05 00:00:00'
    AND (a.status = 'COMPLETED' OR a.updated_at > a.start_time)
)
SELECT * FROM creditable
