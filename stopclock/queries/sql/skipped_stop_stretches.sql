WITH placed AS (
    SELECT *, row_number() OVER run AS place, lead(stop_id) OVER run AS next_stop_id
    FROM visits
    WINDOW run AS (PARTITION BY start_date, trip_id ORDER BY stop_sequence, stop_id)
),
skips AS (
    SELECT *, place - row_number() OVER (PARTITION BY start_date, trip_id ORDER BY place) AS stretch
    FROM placed WHERE schedule_relationship = 'SKIPPED'
)
SELECT start_date, trip_id,
    first(stop_sequence ORDER BY place) AS first_sequence, first(stop_id ORDER BY place) AS first_stop_id,
    last(stop_sequence ORDER BY place) AS last_sequence, last(stop_id ORDER BY place) AS last_stop_id,
    first(route_id ORDER BY place) AS route_id, count(*) AS stop_count,
    last(next_stop_id ORDER BY place) AS resumed_at_stop_id
FROM skips
GROUP BY start_date, trip_id, stretch
