WITH extras AS (
    SELECT start_date, trip_id, route_id, direction_id, stop_id,
        CASE WHEN regexp_full_match(start_time, ' *[0-9]{1,2}(:[0-9]{1,2}){2} *')
            THEN try_cast(string_split(trim(start_time), ':') AS BIGINT[]) END AS parts
    FROM visits ANTI JOIN stop_times USING (trip_id)
    QUALIFY row_number() OVER (PARTITION BY start_date, trip_id ORDER BY stop_sequence DESC, stop_id DESC) = 1
),
candidates AS (
    SELECT trip_id AS matched_trip_id, route_id, stop_id, min(departure_clock) OVER (PARTITION BY trip_id) AS starts,
        try_cast(regexp_extract(direction_id, '^ *([+-]?[0-9]{1,18}) *$', 1) AS BIGINT) AS direction_id
    FROM trips JOIN calls USING (trip_id)
),
best AS (
    SELECT DISTINCT ON (start_date, trip_id)
        start_date, trip_id, matched_trip_id, parts[1] * 3600 + parts[2] * 60 + parts[3] - starts AS offset_seconds
    FROM extras JOIN candidates USING (route_id, direction_id, stop_id)
    WHERE abs(offset_seconds) <= 600
    ORDER BY abs(offset_seconds), matched_trip_id
)
SELECT start_date, trip_id, route_id, matched_trip_id, offset_seconds
FROM extras LEFT JOIN best USING (start_date, trip_id)
