WITH RECURSIVE iv AS (
  SELECT DISTINCT event_id, user_id, ts AS start_ts,
    ts + to_microseconds(CAST(trunc(value * 60000000) AS BIGINT)) AS end_ts,
    CAST(trunc(value * 60000000) AS BIGINT) AS len
  FROM events WHERE ts IS NOT NULL AND user_id IS NOT NULL AND value > 0
),
ordered AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY start_ts, len DESC, event_id) AS rn FROM iv
),
sweep(user_id, rn, event_id, start_ts, end_ts, keep, last_end) AS (
  SELECT user_id, rn, event_id, start_ts, end_ts, TRUE, end_ts FROM ordered WHERE rn = 1
  UNION ALL
  SELECT o.user_id, o.rn, o.event_id, o.start_ts, o.end_ts, o.start_ts >= s.last_end,
    CASE WHEN o.start_ts >= s.last_end THEN o.end_ts ELSE s.last_end END
  FROM sweep s JOIN ordered o ON o.user_id = s.user_id AND o.rn = s.rn + 1
)
SELECT event_id, user_id, start_ts, end_ts FROM sweep WHERE keep
