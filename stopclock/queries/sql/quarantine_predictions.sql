SELECT CAST(ingested_at AS DATE) AS ingest_date,
    CASE
        WHEN coalesce(trip_id, '') = '' THEN 'no_trip'
        WHEN coalesce(stop_id, '') = '' THEN 'no_stop'
        WHEN service_date IS NULL THEN 'bad_date'
        WHEN arrival_time = 0 OR departure_time = 0 THEN 'zero_time'
        WHEN departure_time < arrival_time THEN 'departs_before_arrival'
        ELSE 'clean'
    END AS outcome,
    count(*) AS row_count
FROM predictions
GROUP BY ALL
