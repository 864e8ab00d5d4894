WITH departures AS (
    SELECT DISTINCT start_date, route_id, trip_id, stop_id, stop_sequence, clock,
        CASE WHEN regexp_full_match(direction_id, ' *[+-]?[0-9]{1,18} *')
            THEN try_cast(trim(direction_id) AS BIGINT) END AS direction
    FROM trips
    JOIN active_days USING (service_id)
    JOIN (SELECT DISTINCT start_date, service_date FROM visits) USING (service_date)
    JOIN (
        SELECT trip_id, stop_id, call_sequence AS stop_sequence, min(departure_clock) AS clock FROM calls GROUP BY ALL
    ) USING (trip_id)
    WHERE route_id IS NOT NULL AND stop_id IS NOT NULL AND stop_sequence IS NOT NULL AND clock IS NOT NULL
),
gaps AS (
    SELECT *, clock - lag(clock) OVER (PARTITION BY start_date, route_id, direction, stop_id ORDER BY clock) AS gap
    FROM departures
),
spells AS (
    SELECT *, CASE WHEN gap <= 900 THEN CAST(gap AS DOUBLE) END AS scheduled,
        count(*) FILTER (gap > 900) OVER (PARTITION BY start_date, route_id, direction, stop_id ORDER BY clock) AS spell
    FROM gaps
),
headways AS (
    SELECT route_id, stop_id, scheduled,
        CAST(departed - lag(departed) OVER (same ORDER BY departed) AS DOUBLE) AS actual
    FROM spells
    LEFT JOIN (
        SELECT start_date, trip_id, stop_id, stop_sequence, nullif(departure_time, 0) AS departed
        FROM visits WHERE schedule_relationship IS DISTINCT FROM 'SKIPPED'
    ) USING (start_date, trip_id, stop_id, stop_sequence)
    WINDOW same AS (PARTITION BY start_date, route_id, direction, stop_id, spell)
    QUALIFY count(departed) OVER same > 1
)
SELECT route_id, stop_id, count(scheduled) AS scheduled_headway_count, count(actual) AS actual_headway_count,
    sum(scheduled * scheduled) / (2 * sum(scheduled)) AS scheduled_wait_seconds,
    sum(actual * actual) / (2 * sum(actual)) AS actual_wait_seconds,
    actual_wait_seconds - scheduled_wait_seconds AS excess_wait_seconds
FROM headways
GROUP BY route_id, stop_id
HAVING sum(scheduled) > 0 AND sum(actual) > 0
