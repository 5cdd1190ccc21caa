WITH d AS (
  SELECT DISTINCT a.provider_id, COALESCE(l.name, '?') AS name,
    COALESCE(l.locality, '') AS locality, COALESCE(l.city, '') AS city
  FROM appointments a
  JOIN locations l ON l.id = a.location_id
  WHERE a.deleted_at IS NULL
    AND CAST(a.start_time + INTERVAL 330 MINUTE AS DATE) BETWEEN DATE '2024-04-22' AND DATE '2024-04-28'
)
SELECT provider_id, name, locality, city,
  concat_ws(' ', NULLIF(name, ''), NULLIF(locality, ''), NULLIF(city, '')) AS label
FROM d
