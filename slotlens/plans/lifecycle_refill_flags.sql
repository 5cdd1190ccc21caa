WITH released AS (
  SELECT id, provider_id, start_time, COALESCE(rescheduled_at, updated_at) AS moved
  FROM appointments WHERE deleted_at IS NULL AND status IN ('RESCHEDULED', 'CANCELLED')
),
later AS (
  SELECT r.id, COUNT(o.id) AS n_later,
    COUNT(o.id) FILTER (WHERE o.status IN ('COMPLETED', 'MISSED')) AS n_kept
  FROM released r LEFT JOIN appointments o
    ON o.provider_id = r.provider_id AND o.start_time = r.start_time AND o.id <> r.id
   AND o.deleted_at IS NULL AND o.created_at > r.moved
  GROUP BY r.id
)
SELECT r.id AS appt_id, r.provider_id, r.start_time,
  CASE WHEN l.n_later > 0 THEN 1 ELSE 0 END AS refilled_any,
  CASE WHEN l.n_kept > 0 THEN 1 ELSE 0 END AS refilled_kept,
  l.n_later
FROM released r JOIN later l ON l.id = r.id
