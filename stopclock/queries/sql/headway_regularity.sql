WITH pairs AS (
    SELECT route_id, direction_id, stop_id,
        arrival_clock - lag(arrival_clock) OVER queue AS planned, arrival_time - lag(arrival_time) OVER queue AS actual
    FROM scored_visits WHERE route_id <> ''
    WINDOW queue AS (
        PARTITION BY route_id, direction_id, stop_id, start_date ORDER BY arrival_clock, trip_id, stop_sequence
    )
)
SELECT route_id, direction_id, stop_id, count(*) AS pair_count,
    count(*) FILTER (actual < planned / 4) AS bunched_count, count(*) FILTER (actual > planned * 2) AS gapped_count,
    avg(abs(actual - planned)) AS mean_deviation_seconds
FROM pairs
WHERE planned BETWEEN 1 AND 1800
GROUP BY ALL
