SELECT 'provider_lookup' AS report, COUNT(*) AS rows FROM @provider_lookup@ a
UNION ALL SELECT 'provider_configs', COUNT(*) FROM @provider_configs@ b
UNION ALL SELECT 'week_appointments', COUNT(*) FROM @week_appointments@ c
UNION ALL SELECT 'week_slot_supply', COUNT(*) FROM @week_slot_supply@ d
UNION ALL SELECT 'week_locations', COUNT(*) FROM @week_locations@ e
