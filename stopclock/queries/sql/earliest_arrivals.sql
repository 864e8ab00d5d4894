WITH RECURSIVE served AS (
    SELECT * FROM visits WHERE schedule_relationship IS DISTINCT FROM 'SKIPPED'
),
legs AS MATERIALIZED (
    SELECT start_date, a.stop_id, a.departure_time, b.stop_id AS to_stop_id, b.arrival_time
    FROM served AS a JOIN served AS b USING (start_date, trip_id)
    WHERE a.departure_time <> 0 AND b.stop_sequence > a.stop_sequence AND b.arrival_time > a.departure_time
),
journeys AS (
    SELECT start_date, to_stop_id AS stop_id, arrival_time AS ends_at, 1 AS rides
    FROM legs WHERE legs.stop_id = 'hub-central'
    UNION
    SELECT start_date, to_stop_id, arrival_time, rides + 1
    FROM journeys JOIN legs USING (start_date, stop_id) WHERE departure_time >= ends_at + 120
)
SELECT start_date, stop_id, min(ends_at) AS earliest_arrival_time, min(rides) AS fewest_rides
FROM journeys
WHERE stop_id <> 'hub-central'
GROUP BY ALL
