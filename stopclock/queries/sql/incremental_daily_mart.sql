SELECT
    service_date, route_id,
    count(*) AS total_stop_events,
    round(10 * sum(delay) / count(*)) / 10 + 0.0 AS avg_delay_seconds,
    median(delay) AS median_delay_seconds,
    count(*) FILTER (on_time) AS on_time_count,
    round(1000 * on_time_count / count(*)) / 10 AS pct_on_time
FROM delay_events
GROUP BY service_date, route_id
