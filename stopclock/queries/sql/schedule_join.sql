SELECT
    trip_id, stop_id, route_id, direction_id, start_date, vehicle_id, stop_sequence,
    local_times[1] AS actual_arrival_timestamp, local_times[2] AS actual_departure_timestamp,
    schedule_relationship,
    arrival_parts[1] AS arrival_hour, arrival_parts[2] AS arrival_minute, arrival_parts[3] AS arrival_second,
    departure_parts[1] AS departure_hour, departure_parts[2] AS departure_minute,
    departure_parts[3] AS departure_second
FROM matches
