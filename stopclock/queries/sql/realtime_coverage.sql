WITH seen AS (
    SELECT DISTINCT start_date, trip_id, trip_id AS seen_trip_id FROM predictions WHERE service_date IS NOT NULL
),
scheduled AS (
    SELECT * FROM trips WHERE trip_id IS NOT NULL AND route_id IS NOT NULL AND service_id IS NOT NULL
),
running AS (
    SELECT DISTINCT start_date, service_id FROM scheduled JOIN seen USING (trip_id)
)
SELECT start_date, route_id, count(DISTINCT trip_id) AS expected_trips, count(DISTINCT seen_trip_id) AS seen_trips,
    expected_trips - seen_trips AS missing_trips
FROM scheduled JOIN running USING (service_id) LEFT JOIN seen USING (start_date, trip_id)
GROUP BY 1, 2
