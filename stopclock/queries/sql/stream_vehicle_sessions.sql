WITH moments AS (
    SELECT *, feed_timestamp - lag(feed_timestamp) OVER (PARTITION BY vehicle_id ORDER BY feed_timestamp) AS silence
    FROM (SELECT DISTINCT vehicle_id, feed_timestamp FROM trip_updates WHERE vehicle_id <> '' AND feed_timestamp <> 0)
),
numbered AS (
    SELECT *, count(*) FILTER (silence > 1800) OVER (PARTITION BY vehicle_id ORDER BY feed_timestamp) AS session
    FROM moments
)
SELECT vehicle_id, min(feed_timestamp) AS session_start, max(feed_timestamp) AS session_end,
    count(DISTINCT feed_timestamp) AS report_count, count(DISTINCT nullif(trip_id, '')) AS trip_count
FROM trip_updates JOIN numbered USING (vehicle_id, feed_timestamp)
GROUP BY vehicle_id, session
