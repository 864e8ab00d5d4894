SELECT route_id, direction_id, trip_headsign,
    count(*) FILTER (departure_delay < -120) AS early_count,
    count(*) FILTER (departure_delay BETWEEN -120 AND 300) AS on_time_count,
    count(*) FILTER (departure_delay > 300) AS late_count,
    median(departure_delay) AS median_delay_seconds
FROM matches
LEFT JOIN (SELECT trip_id, min(trip_headsign) AS trip_headsign FROM trips GROUP BY trip_id) USING (trip_id)
WHERE departure_time <> 0 AND departure_delay IS NOT NULL
GROUP BY ALL
