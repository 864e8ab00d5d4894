SELECT 'stg_trip_updates' AS model_name, 'trip_id' AS column_name, trip_id, route_id, stop_id,
    CAST(NULL AS VARCHAR) AS stop_name, ingested_at
FROM trip_updates WHERE trip_id IS NULL
UNION ALL
SELECT 'stg_trip_updates', 'stop_id', trip_id, route_id, stop_id, NULL, ingested_at
FROM trip_updates WHERE stop_id IS NULL
UNION ALL
SELECT 'stg_stops', 'stop_id', NULL, NULL, stop_id, stop_name, NULL FROM stops WHERE stop_id IS NULL
UNION ALL
SELECT 'stg_trips', 'trip_id', trip_id, route_id, NULL, NULL, NULL FROM trips WHERE trip_id IS NULL
