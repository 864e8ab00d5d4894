WITH minutes AS (
    SELECT route_id, CAST(least(greatest(floor(delay / 60), -10), 60) AS INTEGER) AS delay_minute,
        count(*) AS event_count
    FROM delay_events GROUP BY ALL
)
SELECT *,
    sum(event_count) OVER (PARTITION BY route_id ORDER BY delay_minute)
        / sum(event_count) OVER (PARTITION BY route_id) AS cumulative_share
FROM minutes
