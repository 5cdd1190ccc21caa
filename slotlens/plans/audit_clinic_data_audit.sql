WITH slots AS (
    SELECT s.*, b.deleted_at AS dead_at, b.start_time AS b0, b.end_time AS b1,
           EXISTS (SELECT 1 FROM appointment_blocks x WHERE x.provider_id = s.provider_id AND x.is_bookable = 0
                   AND x.deleted_at IS NULL AND x.start_time < s.end_time AND x.end_time > s.start_time) AS under
    FROM roster_slots s LEFT JOIN appointment_blocks b ON b.id = s.block_id
), found AS (
    SELECT 'appointment_blocks' AS table_name, 'bad_interval' AS fault, count(*) AS rows FROM appointment_blocks WHERE end_time <= start_time
    UNION ALL SELECT 'roster_slots', 'bad_interval', count(*) FROM roster_slots WHERE end_time <= start_time
    UNION ALL SELECT 'appointments', 'bad_interval', count(*) FROM appointments WHERE end_time <= start_time
    UNION ALL SELECT 'preferred_windows', 'bad_interval', count(*) FROM preferred_windows WHERE end_time <= start_time
    UNION ALL SELECT 'block_type_maps', 'repeated', (SELECT count(*) FROM block_type_maps) - (SELECT count(*) FROM (SELECT DISTINCT * FROM block_type_maps))
    UNION ALL SELECT 'roster_slots', 'repeated', (SELECT count(*) FROM roster_slots) - (SELECT count(*) FROM (SELECT DISTINCT * FROM roster_slots))
    UNION ALL SELECT 'type_configs', 'repeated', (SELECT count(*) FROM type_configs) - (SELECT count(*) FROM (SELECT DISTINCT * FROM type_configs))
    UNION ALL SELECT 'preferred_windows', 'repeated', (SELECT count(*) FROM preferred_windows) - (SELECT count(*) FROM (SELECT DISTINCT * FROM preferred_windows))
    UNION ALL SELECT 'appointment_blocks', 'orphan', count(*) FROM appointment_blocks WHERE provider_id NOT IN (SELECT id FROM providers)
    UNION ALL SELECT 'preferred_windows', 'orphan', count(*) FROM preferred_windows WHERE provider_id NOT IN (SELECT id FROM providers)
    UNION ALL SELECT 'type_configs', 'orphan', count(*) FROM type_configs
        WHERE provider_id NOT IN (SELECT id FROM providers) OR type_id NOT IN (SELECT id FROM consult_types)
    UNION ALL SELECT 'appointments', 'orphan', count(*) FROM appointments
        WHERE provider_id NOT IN (SELECT id FROM providers) OR type_id NOT IN (SELECT id FROM consult_types)
           OR location_id NOT IN (SELECT id FROM locations)
    UNION ALL SELECT 'roster_slots', 'orphan', count(*) FROM roster_slots
        WHERE provider_id NOT IN (SELECT id FROM providers) OR type_id NOT IN (SELECT id FROM consult_types)
           OR location_id NOT IN (SELECT id FROM locations) OR block_id NOT IN (SELECT id FROM appointment_blocks)
    UNION ALL SELECT 'block_type_maps', 'orphan', count(*) FROM block_type_maps
        WHERE appointment_block_id NOT IN (SELECT id FROM appointment_blocks)
           OR consultation_type_id NOT IN (SELECT id FROM consult_types)
           OR offline_location_id NOT IN (SELECT id FROM locations) OR online_location_id NOT IN (SELECT id FROM locations)
    UNION ALL SELECT 'appointments', 'miscased', count(*) FROM appointments
        WHERE (upper(status) IN ('COMPLETED', 'MISSED', 'RESCHEDULED', 'CANCELLED') AND status <> upper(status))
           OR (lower(mode) = 'offline' AND mode <> 'offline')
    UNION ALL SELECT 'roster_slots', 'dead_block', count(*) FROM slots WHERE dead_at IS NOT NULL
    UNION ALL SELECT 'roster_slots', 'outside_block', count(*) FROM slots WHERE start_time < b0 OR end_time > b1
    UNION ALL SELECT 'roster_slots', 'wrong_shrunk', count(*) FROM slots WHERE (overlaps_non_bookable_block = 1) <> under
)
SELECT * FROM found WHERE rows > 0
