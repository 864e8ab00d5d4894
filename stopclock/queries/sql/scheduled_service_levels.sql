WITH spans AS (
    SELECT trip_id, min(least(arrival_clock, departure_clock)) AS starts,
        max(greatest(arrival_clock, departure_clock)) AS ends
    FROM calls GROUP BY trip_id HAVING starts IS NOT NULL
),
runs AS (
    SELECT DISTINCT service_date, route_id, trip_id, starts, ends
    FROM trips JOIN active_days USING (service_id) JOIN spans USING (trip_id)
    WHERE route_id IS NOT NULL
),
overlapping AS (
    SELECT a.*, count(*) FILTER (b.starts <= a.starts AND a.starts < b.ends) AS under_way
    FROM runs AS a JOIN runs AS b USING (service_date, route_id)
    GROUP BY ALL
)
SELECT service_date, route_id, count(*) AS trip_count, CAST(sum(ends - starts) AS BIGINT) AS service_seconds,
    min(starts) AS first_start_seconds, max(ends) AS last_end_seconds, max(under_way) AS peak_trips
FROM overlapping
GROUP BY service_date, route_id
