SELECT start_date, trip_id, route_id, vehicle_id,
    min(feed_timestamp) OVER (PARTITION BY start_date, trip_id) AS first_seen, feed_timestamp AS last_seen,
    stop_id AS next_stop_id, stop_sequence AS next_stop_sequence, arrival_time AS next_arrival_time
FROM identified
WHERE feed_timestamp <> 0 AND schedule_relationship IS DISTINCT FROM 'SKIPPED'
QUALIFY 1 = row_number() OVER (
    PARTITION BY start_date, trip_id
    ORDER BY feed_timestamp DESC, stop_sequence, stop_id, arrival_time NULLS LAST, vehicle_id NULLS LAST,
        route_id NULLS LAST
)
