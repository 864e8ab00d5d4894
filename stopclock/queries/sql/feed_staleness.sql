SELECT CAST(ingested_at AS DATE) AS ingest_date, route_id, count(*) AS row_count,
    count(*) FILTER (age IS NULL) AS undated_count, count(*) FILTER (age < 0) AS future_count,
    count(*) FILTER (age > 900) AS stale_count, median(age) AS median_age_seconds, max(age) AS max_age_seconds
FROM (
    SELECT *, CAST(epoch(date_trunc('second', ingested_at)) AS BIGINT) - nullif(feed_timestamp, 0) AS age
    FROM trip_updates
)
GROUP BY ALL
