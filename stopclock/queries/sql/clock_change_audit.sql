WITH both_delays AS (
    SELECT *,
        arrival_time - (epoch(timezone('America/New_York', service_date + INTERVAL 12 HOUR)) - 43200 + arrival_clock)
            AS elapsed
    FROM delay_events WHERE arrival_time <> 0
)
SELECT start_date, route_id, count(*) AS event_count, count(*) FILTER (elapsed <> delay) AS shifted_count,
    count(*) FILTER (on_time) AS wall_on_time_count,
    count(*) FILTER (elapsed BETWEEN -120 AND 300) AS elapsed_on_time_count
FROM both_delays
GROUP BY ALL
HAVING shifted_count > 0
