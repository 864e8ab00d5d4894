WITH bad_hours AS (
    SELECT route_id, date_trunc('hour', due_arrival) AS begins, count(*) AS n, count(*) FILTER (on_time) AS k,
        max(delay) AS worst
    FROM scored_visits WHERE route_id <> '' GROUP BY ALL HAVING n >= 5 AND k <= n / 2
),
marked AS (
    SELECT *,
        lag(begins) OVER (PARTITION BY route_id ORDER BY begins) IS DISTINCT FROM begins - INTERVAL 1 HOUR AS opens
    FROM bad_hours
)
SELECT route_id, min(begins) AS episode_start, max(begins) + INTERVAL 1 HOUR AS episode_end,
    CAST(sum(n) AS BIGINT) AS visit_count, CAST(sum(k) AS BIGINT) AS on_time_count, max(worst) AS max_delay_seconds
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY route_id ORDER BY begins) AS episode FROM marked)
GROUP BY route_id, episode
