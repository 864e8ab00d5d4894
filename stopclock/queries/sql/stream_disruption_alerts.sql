SELECT route_id, window_start, count(*) AS event_count, count(*) FILTER (on_time) AS on_time_count,
    max(delay) AS max_delay_seconds
FROM (
    SELECT *, time_bucket(INTERVAL 15 MINUTE, make_timestamp(feed_timestamp * 1000000))
        - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM delay_events WHERE route_id <> '' AND feed_timestamp <> 0 AND local_times[3] IS NOT NULL
)
GROUP BY ALL
HAVING event_count >= 20 AND on_time_count * 4 <= event_count
