WITH merged AS (
    SELECT trip_id, call_sequence AS stop_sequence, min(stop_id) AS stop_id,
        coalesce(min(arrival_clock), min(departure_clock)) AS arrives,
        coalesce(min(departure_clock), min(arrival_clock)) AS departs,
        row_number() OVER (PARTITION BY trip_id ORDER BY call_sequence) AS place
    FROM calls WHERE trip_id IS NOT NULL AND call_sequence IS NOT NULL GROUP BY 1, 2
),
timed AS (
    SELECT * FROM merged WHERE arrives IS NOT NULL
),
estimated AS (
    SELECT call.*, behind.departs + CAST(floor(
        (ahead.arrives - behind.departs) * (call.place - behind.place) / (ahead.place - behind.place)
    ) AS BIGINT) AS estimate
    FROM merged AS call
    ASOF LEFT JOIN timed AS behind ON behind.trip_id = call.trip_id AND call.place > behind.place
    ASOF LEFT JOIN timed AS ahead ON ahead.trip_id = call.trip_id AND call.place < ahead.place
)
SELECT trip_id, stop_sequence, stop_id, coalesce(arrives, estimate) AS arrival_seconds,
    coalesce(departs, estimate) AS departure_seconds, arrives IS NULL AND estimate IS NOT NULL AS interpolated
FROM estimated
