SELECT route_id, trip_id,
    CASE
        WHEN coalesce(trip_id, '') = '' THEN 'no_trip'
        WHEN trip_id NOT IN (SELECT trip_id FROM stop_times WHERE trip_id IS NOT NULL) THEN 'unknown_trip'
        WHEN coalesce(stop_id, '') = '' THEN 'no_stop'
        ELSE 'stop_not_on_trip'
    END AS reason,
    count(*) AS row_count, min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at
FROM trip_updates ANTI JOIN stop_times USING (trip_id, stop_id)
GROUP BY 1, 2, 3
