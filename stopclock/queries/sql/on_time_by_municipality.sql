WITH places AS (
    SELECT stop_id, min(nullif(lower(trim(municipality, ' ')), '')) AS municipality,
        bool_or(wheelchair_boarding = '1') AS has_access
    FROM stops GROUP BY stop_id
)
SELECT
    municipality, coalesce(has_access, false) AS accessible,
    count(*) AS total_stop_events,
    round(10 * sum(delay) / count(*)) / 10 + 0.0 AS avg_delay_seconds,
    median(delay) AS median_delay_seconds,
    count(*) FILTER (on_time) AS on_time_count,
    round(1000 * on_time_count / count(*)) / 10 AS pct_on_time
FROM delay_events LEFT JOIN places USING (stop_id)
GROUP BY 1, 2
