SELECT
    trip_id, route_id, direction_id, start_date, start_time, vehicle_id, stop_id, stop_sequence,
    local_times[1] AS arrival_timestamp, local_times[2] AS departure_timestamp, local_times[3] AS feed_timestamp,
    schedule_relationship, ingested_at
FROM predictions
