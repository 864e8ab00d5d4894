WITH runs AS (
    SELECT start_date, trip_id,
        first(arrival_time ORDER BY stop_sequence, stop_id) AS started_at,
        first(delay ORDER BY stop_sequence, stop_id) AS start_delay_seconds,
        last(delay ORDER BY stop_sequence, stop_id) AS end_delay,
        last(vehicle_id ORDER BY stop_sequence, stop_id) AS vehicle_id
    FROM scored_visits GROUP BY 1, 2
),
duties AS (
    SELECT *, row_number() OVER duty AS place,
        coalesce(start_delay_seconds > 300 AND lag(end_delay) OVER duty > 300, false) AS inherits
    FROM runs WHERE vehicle_id <> ''
    WINDOW duty AS (PARTITION BY vehicle_id, start_date ORDER BY started_at, trip_id)
)
SELECT start_date, late.trip_id, vehicle_id, late.start_delay_seconds,
    arg_max(root.trip_id, root.place) AS root_trip_id, CAST(min(late.place - root.place) AS INTEGER) AS chain_depth
FROM duties AS late JOIN duties AS root USING (vehicle_id, start_date)
WHERE late.inherits AND NOT root.inherits AND root.place < late.place
GROUP BY 1, 2, 3, 4
