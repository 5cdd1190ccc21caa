WITH seen AS (
    SELECT a.*, a.start_time + INTERVAL 330 MINUTE AS ls, a.created_at + INTERVAL 330 MINUTE AS lc,
           COALESCE(a.rescheduled_at, a.updated_at) AS moved, c.code
    FROM appointments a
    JOIN providers p ON p.id = a.provider_id AND p.is_physician = 1 AND p.deleted_at IS NULL
    JOIN consult_types c ON c.id = a.type_id AND c.code IN ('SC', 'FU', 'RR', 'PQ')
    WHERE a.deleted_at IS NULL AND a.start_time + INTERVAL 330 MINUTE >= DATE '2024-02-12'
), labelled AS (
    SELECT *, CAST(ls AS DATE) AS dt, CASE WHEN code = 'SC' THEN 'SC' ELSE 'RPT' END AS typ,
           COALESCE(mode = 'offline', FALSE) AS off, COALESCE(program = 'mental_health', FALSE) AS mh,
           len(list_filter([0, 1, 2, 4, 7, 14], lambda edge: date_diff('day', CAST(lc AS DATE), CAST(ls AS DATE)) > edge)) AS bucket
    FROM seen
), ended AS (
    SELECT typ, off, mh, bucket,
           CASE WHEN status = 'COMPLETED' THEN 0
                WHEN status = 'MISSED' OR moved >= start_time OR date_diff('hour', moved, start_time) < 24 THEN 1 END AS lost
    FROM labelled
    WHERE status IN ('COMPLETED', 'MISSED', 'RESCHEDULED', 'CANCELLED') AND dt < DATE '2024-05-12'
), rates AS (
    SELECT typ, off, mh, bucket, avg(lost) AS rate FROM ended GROUP BY ALL
), coming AS (
    SELECT l.*, COALESCE(r.rate, (SELECT avg(lost) FROM ended)) AS rate
    FROM labelled l LEFT JOIN rates r USING (typ, off, mh, bucket)
    WHERE status = 'SCHEDULED' AND dt BETWEEN DATE '2024-05-12' AND DATE '2024-05-18'
)
SELECT provider_id, dt, typ, count(*) AS bookings, sum(rate) AS expected_lost,
       sum(rate * epoch_us(end_time - start_time) / 6e7) AS expected_lost_min
FROM coming GROUP BY ALL
