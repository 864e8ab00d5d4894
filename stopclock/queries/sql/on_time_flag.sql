SELECT
    trip_id, route_id, direction_id, stop_id, stop_sequence, vehicle_id, schedule_relationship,
    due_arrival AS scheduled_arrival_timestamp, local_times[1] AS actual_arrival_timestamp,
    delay AS arrival_delay_seconds,
    due_departure AS scheduled_departure_timestamp, local_times[2] AS actual_departure_timestamp,
    departure_delay AS departure_delay_seconds,
    CAST(on_time AS INTEGER) AS is_on_time
FROM delay_events
