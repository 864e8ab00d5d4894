WITH places AS (
    SELECT DISTINCT ON (stop_id) *
    FROM (
        SELECT stop_id, stop_name,
            try_cast(regexp_extract(stop_lat, form, 1) AS DOUBLE) AS stop_lat,
            try_cast(regexp_extract(stop_lon, form, 1) AS DOUBLE) AS stop_lon
        FROM (SELECT *, '^ *([+-]?[0-9]{1,18}(\.[0-9]*)?([eE][+-]?[0-9]+)?) *$' AS form FROM stops)
    )
    ORDER BY stop_name NULLS LAST, stop_lat NULLS LAST, stop_lon NULLS LAST
)
SELECT
    stop_id, stop_name, stop_lat, stop_lon,
    count(*) AS total_stop_events,
    round(10 * sum(delay) / count(*)) / 10 + 0.0 AS avg_delay_seconds,
    median(delay) AS median_delay_seconds,
    count(*) FILTER (on_time) AS on_time_count,
    round(1000 * on_time_count / count(*)) / 10 AS pct_on_time
FROM delay_events LEFT JOIN places USING (stop_id)
GROUP BY stop_id, stop_name, stop_lat, stop_lon
