WITH scheduled AS (
    SELECT DISTINCT strftime(service_date, '%Y%m%d') AS start_date, route_id, trip_id
    FROM trips JOIN active_days USING (service_id)
    WHERE route_id IS NOT NULL AND trip_id IS NOT NULL
),
latest AS (
    SELECT * FROM trip_statuses
    QUALIFY 1 = row_number() OVER (
        PARTITION BY start_date, trip_id
        ORDER BY feed_timestamp DESC NULLS LAST, ingested_at DESC NULLS LAST, trip_relationship DESC NULLS LAST
    )
),
outcomes AS (
    SELECT start_date, scheduled.route_id,
        CASE WHEN trip_relationship = 'CANCELED' THEN 'cancelled' WHEN was_seen THEN 'ran' ELSE 'missing' END AS outcome
    FROM scheduled
    LEFT JOIN latest USING (start_date, trip_id)
    LEFT JOIN (SELECT DISTINCT start_date, trip_id, true AS was_seen FROM trip_updates) USING (start_date, trip_id)
    WHERE start_date IN (SELECT start_date FROM trip_updates UNION SELECT start_date FROM trip_statuses)
)
SELECT start_date, route_id, count(*) AS scheduled_trips, count(*) FILTER (outcome = 'cancelled') AS cancelled_trips,
    count(*) FILTER (outcome = 'ran') AS ran_trips, count(*) FILTER (outcome = 'missing') AS missing_trips,
    ((2000 * (cancelled_trips + missing_trips) + scheduled_trips) // (2 * scheduled_trips)) / 10 AS pct_not_run
FROM outcomes
GROUP BY start_date, route_id
