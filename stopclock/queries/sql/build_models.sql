SELECT 'stg_stops' AS model_name, count(*) AS row_count FROM stops
UNION ALL SELECT 'stg_trips', count(*) FROM trips
UNION ALL SELECT 'stg_stop_times', count(*) FROM stop_times
UNION ALL SELECT 'stg_trip_updates', count(*) FROM trip_updates
UNION ALL SELECT 'int_trip_performance', count(*) FROM matches
UNION ALL SELECT 'on_time_performance_by_route', count(*) FROM (SELECT DISTINCT route_id FROM delay_events)
UNION ALL SELECT 'on_time_performance_by_hour', count(DISTINCT scheduled_hour) FROM delay_events
