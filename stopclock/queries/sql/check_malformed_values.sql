WITH findings (table_name, column_name, raw_value) AS (
    SELECT 'stops', name, value FROM (UNPIVOT stops ON stop_lat, stop_lon)
    WHERE NOT regexp_full_match(value, ' *[+-]?[0-9]{1,18}(\.[0-9]*)?([eE][+-]?[0-9]+)? *')
    UNION ALL
    SELECT 'trips', 'direction_id', direction_id FROM trips
    WHERE NOT regexp_full_match(direction_id, ' *[+-]?[0-9]{1,18} *')
    UNION ALL
    SELECT 'stop_times', 'stop_sequence', stop_sequence FROM stop_times
    WHERE NOT regexp_full_match(stop_sequence, ' *[+-]?[0-9]{1,18} *')
    UNION ALL
    SELECT 'stop_times', name, value FROM (UNPIVOT stop_times ON arrival_time, departure_time)
    WHERE NOT regexp_full_match(value, ' *[0-9]{1,2}(:[0-9]{1,2}){2} *')
    UNION ALL
    SELECT 'trip_updates', 'start_date', start_date FROM predictions SEMI JOIN stop_times USING (trip_id, stop_id)
    WHERE start_date IS NOT NULL AND service_date IS NULL
)
SELECT *, count(*) AS row_count FROM findings GROUP BY ALL
