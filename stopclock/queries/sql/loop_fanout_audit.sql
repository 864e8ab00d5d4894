WITH counted AS (
    SELECT route_id, count(*) AS prediction_count
    FROM predictions SEMI JOIN (SELECT * FROM calls WHERE arrival_clock IS NOT NULL) USING (trip_id, stop_id)
    WHERE service_date IS NOT NULL AND local_times[1] IS NOT NULL
    GROUP BY route_id
)
SELECT counted.route_id, count(*) AS event_count, count(*) FILTER (on_time) AS on_time_count, prediction_count,
    count(*) FILTER (stop_sequence NOT IN (0, call_sequence)) AS wrong_call_count,
    count(*) FILTER (stop_sequence NOT IN (0, call_sequence) AND on_time) AS wrong_call_on_time_count
FROM delay_events JOIN counted ON delay_events.route_id IS NOT DISTINCT FROM counted.route_id
GROUP BY counted.route_id, prediction_count
HAVING event_count > prediction_count
