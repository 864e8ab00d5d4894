WITH traversals AS (
    SELECT stop_id AS from_stop_id, lead(stop_id) OVER run AS to_stop_id,
        lead(arrival_time) OVER run - arrival_time AS running, lead(delay) OVER run - delay AS gain
    FROM scored_visits
    WINDOW run AS (PARTITION BY start_date, trip_id ORDER BY stop_sequence, stop_id)
)
SELECT from_stop_id, to_stop_id, count(*) AS traversal_count, avg(gain) AS mean_gain_seconds,
    list(running ORDER BY running)[(count(*) * 50 + 99) // 100] AS p50_seconds,
    list(running ORDER BY running)[(count(*) * 90 + 99) // 100] AS p90_seconds
FROM traversals
WHERE to_stop_id IS NOT NULL
GROUP BY 1, 2
