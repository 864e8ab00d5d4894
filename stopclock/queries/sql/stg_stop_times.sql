SELECT
    trip_id, stop_id, call_sequence AS stop_sequence,
    arrival_parts[1] AS arrival_hour, arrival_parts[2] AS arrival_minute, arrival_parts[3] AS arrival_second,
    departure_parts[1] AS departure_hour, departure_parts[2] AS departure_minute,
    departure_parts[3] AS departure_second
FROM calls
