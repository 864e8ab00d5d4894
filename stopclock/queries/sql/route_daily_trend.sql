WITH days AS (
    SELECT route_id, service_date, count(*) AS n, count(*) FILTER (on_time) AS k
    FROM delay_events WHERE route_id <> '' GROUP BY ALL
)
SELECT today.route_id, today.service_date, today.n AS total_stop_events,
    round(1000 * today.k / today.n) / 10 AS pct_on_time,
    round(1000 * sum(past.k) FILTER (today.service_date - past.service_date < 7)
        / sum(past.n) FILTER (today.service_date - past.service_date < 7)) / 10 AS pct_on_time_7d,
    max(round(1000 * past.k / past.n) / 10) FILTER (today.service_date - past.service_date = 7)
        AS pct_on_time_week_before
FROM days AS today
JOIN days AS past ON past.route_id = today.route_id AND today.service_date - past.service_date BETWEEN 0 AND 7
GROUP BY 1, 2, 3, 4
