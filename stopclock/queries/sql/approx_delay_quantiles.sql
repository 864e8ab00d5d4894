WITH scopes AS (
    SELECT if(grouping(route_id) = 0, 'route', 'network') AS scope, route_id, count(*) AS event_count,
        list(CAST(delay AS DOUBLE) ORDER BY delay) AS delays
    FROM delay_events GROUP BY ROLLUP (route_id) HAVING count(*) > 0
)
SELECT scope, route_id, event_count,
    delays[(event_count * 50 + 99) // 100] AS p50_seconds,
    delays[(event_count * 90 + 99) // 100] AS p90_seconds,
    delays[(event_count * 99 + 99) // 100] AS p99_seconds
FROM scopes
