WITH judged AS (
    SELECT trip_id, unnest([
        if(NOT EXISTS (FROM trips WHERE trips.trip_id = call.trip_id), 'unknown_trip', NULL),
        if(NOT EXISTS (FROM stops WHERE stops.stop_id = call.stop_id), 'unknown_stop', NULL),
        if(1 < (
            SELECT count(*) FROM calls AS other
            WHERE other.trip_id = call.trip_id AND other.call_sequence = call.call_sequence
        ), 'repeated_sequence', NULL),
        if(departure_clock < arrival_clock, 'departs_before_arrival', NULL),
        if(EXISTS (
            FROM calls AS other
            WHERE other.trip_id = call.trip_id AND other.call_sequence < call.call_sequence
                AND other.departure_clock > call.arrival_clock
        ), 'runs_backwards', NULL)
    ]) AS issue
    FROM calls AS call
)
SELECT trip_id, issue, count(*) AS row_count FROM judged WHERE trip_id IS NOT NULL AND issue IS NOT NULL GROUP BY ALL
