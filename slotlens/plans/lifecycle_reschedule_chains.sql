WITH RECURSIVE released AS (
  SELECT id, patient_id, start_time, COALESCE(rescheduled_at, updated_at) AS moved
  FROM appointments
  WHERE deleted_at IS NULL AND status IN ('RESCHEDULED', 'CANCELLED') AND patient_id IS NOT NULL
),
cands AS (
  SELECT r.id AS appt_id, c.id AS successor_id, r.patient_id, r.moved AS moved_at,
    c.created_at AS successor_created_at,
    date_diff('day', CAST(r.start_time + INTERVAL 330 MINUTE AS DATE), CAST(c.start_time + INTERVAL 330 MINUTE AS DATE)) AS gap_days,
    ROW_NUMBER() OVER (PARTITION BY r.id ORDER BY c.created_at, c.id) AS rn
  FROM released r JOIN appointments c
    ON c.patient_id = r.patient_id AND c.id <> r.id AND c.deleted_at IS NULL
   AND c.created_at BETWEEN r.moved - INTERVAL 5 MINUTE AND r.moved + INTERVAL 5 MINUTE
),
links AS (
  SELECT appt_id, successor_id, patient_id, moved_at, successor_created_at, gap_days FROM cands WHERE rn = 1
),
starts AS (SELECT appt_id, successor_id FROM links WHERE appt_id NOT IN (SELECT successor_id FROM links)),
walk(start_id, cur, hops, seen) AS (
  SELECT appt_id, successor_id, 1, [appt_id, successor_id] FROM starts
  UNION ALL
  SELECT w.start_id, l.successor_id, w.hops + 1, list_append(w.seen, l.successor_id)
  FROM walk w JOIN links l ON l.appt_id = w.cur
  WHERE NOT list_contains(w.seen, l.successor_id)
),
ends AS (SELECT start_id, max(hops) AS hops, arg_max(cur, hops) AS last_id FROM walk GROUP BY start_id)
SELECT e.start_id AS appt_id, e.hops, e.last_id, a.status AS last_status
FROM ends e LEFT JOIN appointments a ON a.id = e.last_id
