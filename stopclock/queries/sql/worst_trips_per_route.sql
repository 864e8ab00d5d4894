WITH scored AS (
    SELECT route_id, trip_id, count(DISTINCT start_date) AS day_count, count(*) AS visit_count,
        count(*) FILTER (delay > 300) AS late_count, median(delay) AS median_delay_seconds
    FROM scored_visits WHERE route_id <> '' GROUP BY ALL HAVING day_count >= 3
)
SELECT route_id,
    CAST(row_number() OVER (
        PARTITION BY route_id ORDER BY late_count / visit_count DESC, median_delay_seconds DESC, trip_id
    ) AS INTEGER) AS trip_rank,
    * EXCLUDE (route_id)
FROM scored
QUALIFY trip_rank <= 3
