SELECT stop_id, feeder.route_id AS from_route_id, onward.route_id AS to_route_id, count(*) AS connection_count,
    count(*) FILTER (onward.departure_time - feeder.arrival_time >= 60) AS made_count,
    avg(onward.departure_time - feeder.arrival_time) AS mean_slack_seconds
FROM timed_visits AS feeder JOIN timed_visits AS onward USING (start_date, stop_id)
WHERE feeder.route_id <> '' AND onward.route_id <> '' AND feeder.route_id <> onward.route_id
    AND feeder.arrival_time <> 0 AND onward.departure_time <> 0
    AND onward.departure_clock - feeder.arrival_clock BETWEEN 120 AND 900
GROUP BY 1, 2, 3
