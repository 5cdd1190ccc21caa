SELECT 'providers' AS table_name, COUNT(*) AS rows FROM providers
UNION ALL SELECT 'locations', COUNT(*) FROM locations
UNION ALL SELECT 'consult_types', COUNT(*) FROM consult_types
UNION ALL SELECT 'appointment_blocks', COUNT(*) FROM appointment_blocks
UNION ALL SELECT 'block_type_maps', COUNT(*) FROM block_type_maps
UNION ALL SELECT 'roster_slots', COUNT(*) FROM roster_slots
UNION ALL SELECT 'appointments', COUNT(*) FROM appointments
UNION ALL SELECT 'type_configs', COUNT(*) FROM type_configs
UNION ALL SELECT 'preferred_windows', COUNT(*) FROM preferred_windows
