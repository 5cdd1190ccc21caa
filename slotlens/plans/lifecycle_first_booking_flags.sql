WITH live AS (SELECT * FROM appointments WHERE deleted_at IS NULL AND patient_id IS NOT NULL),
firsts AS (SELECT patient_id, MIN(created_at) AS first_created FROM live GROUP BY patient_id)
SELECT a.id AS appt_id, a.patient_id, f.first_created,
  CASE WHEN a.created_at <= f.first_created + INTERVAL 1 MINUTE THEN 1 ELSE 0 END AS is_first
FROM live a JOIN firsts f ON f.patient_id = a.patient_id
