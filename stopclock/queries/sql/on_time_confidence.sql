WITH cells AS (
    SELECT route_id, scheduled_hour, count(*) AS n, count(*) FILTER (on_time) AS k, k / n AS p,
        CAST(1.96 AS DOUBLE) AS z, z * sqrt(p * (1 - p) / n + z * z / (4 * n * n)) AS spread
    FROM scored_visits GROUP BY 1, 2
)
SELECT route_id, scheduled_hour, n AS visit_count, k AS on_time_count,
    if(k = 0, 0, (p + z * z / (2 * n) - spread) / (1 + z * z / n)) AS share_low,
    if(k = n, 1, (p + z * z / (2 * n) + spread) / (1 + z * z / n)) AS share_high
FROM cells
