WITH hours AS (
    SELECT scheduled_hour, count(*) AS events,
        round(1000 * count(*) FILTER (on_time) / count(*)) / 10 AS pct,
        round(10 * sum(delay) / count(*)) / 10 + 0.0 AS mean
    FROM delay_events GROUP BY scheduled_hour
)
SELECT
    CASE
        WHEN scheduled_hour IN (0, 3, 4, 5) THEN 'overnight'
        WHEN scheduled_hour BETWEEN 7 AND 9 THEN 'morning'
        WHEN scheduled_hour BETWEEN 14 AND 19 THEN 'afternoon'
        WHEN scheduled_hour BETWEEN 21 AND 23 THEN 'late'
        ELSE 'other'
    END AS period_name,
    CAST(count(*) AS INTEGER) AS hour_count, CAST(sum(events) AS BIGINT) AS total_stop_events,
    min(pct) AS min_pct_on_time, max(pct) AS max_pct_on_time,
    min(mean) AS min_avg_delay_seconds, max(mean) AS max_avg_delay_seconds
FROM hours
GROUP BY period_name
