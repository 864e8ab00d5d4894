SELECT
    CAST(grouping(route_id, scheduled_hour, day_type) AS INTEGER) AS rollup_level,
    route_id, scheduled_hour, day_type,
    count(*) AS total_stop_events,
    round(10 * sum(delay) / count(*)) / 10 + 0.0 AS avg_delay_seconds,
    median(delay) AS median_delay_seconds,
    count(*) FILTER (on_time) AS on_time_count,
    round(1000 * on_time_count / count(*)) / 10 AS pct_on_time
FROM (SELECT *, if(isodow(service_date) >= 6, 'weekend', 'weekday') AS day_type FROM delay_events)
GROUP BY CUBE (route_id, scheduled_hour, day_type)
HAVING count(*) > 0
