WITH judged AS (
    SELECT *, unnest([60, 180, 300, 600]) AS late_seconds
    FROM (SELECT route_id, delay, unnest([0, 60, 120]) AS early_seconds FROM delay_events)
),
scored AS (
    SELECT route_id, early_seconds, late_seconds, count(*) AS total_stop_events,
        count(*) FILTER (delay BETWEEN -early_seconds AND late_seconds) AS on_time_count,
        round(1000 * on_time_count / count(*)) / 10 AS pct_on_time
    FROM judged GROUP BY 1, 2, 3
)
SELECT *,
    CAST(rank() OVER (PARTITION BY early_seconds, late_seconds ORDER BY pct_on_time DESC) AS INTEGER) AS route_rank
FROM scored
