WITH ended AS (
    SELECT CAST(a.start_time + INTERVAL 330 MINUTE AS DATE) AS dt, c.code = 'SC' AS sc,
           COALESCE(a.mode = 'offline', FALSE) AS off, COALESCE(a.program = 'mental_health', FALSE) AS mh,
           date_diff('day', CAST(a.created_at + INTERVAL 330 MINUTE AS DATE), CAST(a.start_time + INTERVAL 330 MINUTE AS DATE)) AS lead,
           len(list_filter([0, 1, 2, 4, 7, 14], lambda edge: lead > edge)) AS bucket,
           COALESCE(a.rescheduled_at, a.updated_at) AS moved,
           CASE WHEN a.status = 'COMPLETED' THEN 0
                WHEN a.status = 'MISSED' OR moved >= a.start_time OR date_diff('hour', moved, a.start_time) < 24 THEN 1 END AS lost
    FROM appointments a
    JOIN providers p ON p.id = a.provider_id AND p.is_physician = 1 AND p.deleted_at IS NULL
    JOIN consult_types c ON c.id = a.type_id AND c.code IN ('SC', 'FU', 'RR', 'PQ')
    WHERE a.deleted_at IS NULL AND a.status IN ('COMPLETED', 'MISSED', 'RESCHEDULED', 'CANCELLED')
), weeks AS (
    SELECT DATE '2024-03-11' + CAST(7 * k AS INTEGER) AS monday FROM range(8) r(k)
), history AS (
    SELECT monday, e.* FROM weeks JOIN ended e ON e.dt < monday AND e.dt >= monday - 90
), rates AS (
    SELECT monday, sc, off, mh, bucket, avg(lost) AS own FROM history GROUP BY ALL
), overall AS (
    SELECT monday, avg(lost) AS everyone FROM history GROUP BY ALL
), tested AS (
    SELECT w.monday, e.bucket, e.lost, COALESCE(own, everyone) AS rate
    FROM weeks w JOIN ended e ON e.dt BETWEEN w.monday AND w.monday + 6 AND e.lost IS NOT NULL
    LEFT JOIN rates r ON r.monday = w.monday AND r.sc = e.sc AND r.off = e.off AND r.mh = e.mh AND r.bucket = e.bucket
    LEFT JOIN overall o ON o.monday = w.monday
)
SELECT monday AS week_start, CAST(bucket AS INTEGER) AS bucket, count(*) AS bookings, sum(rate) AS expected_lost,
       CAST(sum(lost) AS BIGINT) AS actual_lost, avg((rate - lost) ** 2) AS brier
FROM tested GROUP BY ALL
