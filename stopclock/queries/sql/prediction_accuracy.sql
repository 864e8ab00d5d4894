WITH forecasts AS (
    SELECT DISTINCT start_date, trip_id, stop_id, stop_sequence, visits.route_id, early.feed_timestamp,
        early.arrival_time - early.feed_timestamp AS notice, early.arrival_time - visits.arrival_time AS miss
    FROM visits JOIN trip_updates AS early USING (start_date, trip_id, stop_id, stop_sequence)
    WHERE visits.arrival_time <> 0 AND early.arrival_time <> 0 AND early.feed_timestamp <> 0
        AND early.feed_timestamp < visits.feed_timestamp
)
SELECT route_id, list_max(list_filter([0, 5, 10, 20, 30, 60], lambda ahead: ahead * 60 <= notice)) AS horizon_minutes,
    count(*) AS forecast_count, avg(miss) AS mean_error_seconds, avg(abs(miss)) AS mean_abs_error_seconds,
    count(*) FILTER (abs(miss) <= 60) AS within_minute_count
FROM forecasts
WHERE notice >= 0
GROUP BY 1, 2
