SELECT * EXCLUDE (ingested_at, service_date, local_times),
    min(ingested_at) AS ingested_at, count(*) AS copy_count, service_date
FROM predictions
GROUP BY ALL
