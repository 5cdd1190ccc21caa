SELECT provider_id,
  COALESCE(location_type, slot_category) AS kind,
  start_time + INTERVAL 330 MINUTE AS win_start,
  end_time + INTERVAL 330 MINUTE AS win_end,
  CASE WHEN cutoff_scopes IS NULL THEN NULL ELSE CAST(to_json(cutoff_scopes) AS VARCHAR) END AS cutoffs
FROM preferred_windows
WHERE deleted_at IS NULL AND type = 'live'
  AND CAST(start_time + INTERVAL 330 MINUTE AS DATE) = DATE '2024-04-25'
