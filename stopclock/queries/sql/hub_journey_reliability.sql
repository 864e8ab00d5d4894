WITH RECURSIVE dated AS (
    SELECT *, CAST(epoch(timezone('America/New_York', service_date + INTERVAL 12 HOUR)) AS BIGINT) - 43200 AS day_start
    FROM visits
),
timings AS (
    SELECT true AS as_planned, start_date, day_start, trip_id, stop_id, call_sequence AS stop_sequence,
        day_start + min(arrival_clock) AS arrives, day_start + min(departure_clock) AS departs
    FROM (SELECT DISTINCT start_date, day_start, trip_id FROM dated) JOIN calls USING (trip_id)
    WHERE stop_id IS NOT NULL AND call_sequence IS NOT NULL
    GROUP BY start_date, day_start, trip_id, stop_id, call_sequence
    UNION ALL
    SELECT false, start_date, day_start, trip_id, stop_id, stop_sequence, arrival_time, nullif(departure_time, 0)
    FROM dated WHERE schedule_relationship IS DISTINCT FROM 'SKIPPED'
),
hours AS (
    SELECT DISTINCT start_date, CAST((departs - day_start) // 3600 AS INTEGER) AS leave_hour
    FROM timings WHERE as_planned AND stop_id = 'hub-central'
),
legs AS MATERIALIZED (
    SELECT as_planned, start_date, a.day_start, a.stop_id, a.departs, b.stop_id AS to_stop_id, b.arrives
    FROM timings AS a JOIN timings AS b USING (as_planned, start_date, trip_id)
    WHERE b.stop_sequence > a.stop_sequence AND b.arrives > a.departs
),
journeys AS (
    SELECT as_planned, start_date, leave_hour, to_stop_id AS stop_id, arrives - day_start - leave_hour * 3600 AS taken
    FROM legs JOIN hours USING (start_date)
    WHERE stop_id = 'hub-central' AND departs >= day_start + leave_hour * 3600
    UNION
    SELECT as_planned, start_date, leave_hour, to_stop_id, arrives - day_start - leave_hour * 3600
    FROM journeys JOIN legs USING (as_planned, start_date, stop_id)
    WHERE departs >= day_start + leave_hour * 3600 + taken + 120
),
days AS (
    SELECT stop_id, leave_hour, start_date, min(taken) FILTER (as_planned) AS planned,
        min(taken) FILTER (NOT as_planned) - planned AS excess
    FROM journeys WHERE stop_id <> 'hub-central' GROUP BY 1, 2, 3 HAVING planned IS NOT NULL
)
SELECT 'hub-central' AS origin_stop_id, stop_id, leave_hour, count(*) AS day_count,
    count(*) FILTER (excess IS NULL) AS stranded_count, count(*) FILTER (excess > 300) AS late_count,
    avg(planned) AS mean_planned_seconds, avg(excess) AS mean_excess_seconds, max(excess) AS max_excess_seconds
FROM days
GROUP BY stop_id, leave_hour
