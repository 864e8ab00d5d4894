SELECT start_date, route_id, count(*) FILTER (delay < -120) AS early_count,
    count(*) FILTER (on_time) AS on_time_count, count(*) FILTER (delay > 300) AS late_count
FROM scored_visits
GROUP BY ALL
