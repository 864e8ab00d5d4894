SELECT count(*) AS event_count,
    median(delay) AS local_median_seconds,
    median(arrival_time - epoch(due_arrival)) AS utc_median_seconds,
    CAST(round(local_median_seconds / 3600) AS BIGINT) AS local_skew_hours,
    CAST(round(utc_median_seconds / 3600) AS BIGINT) AS utc_skew_hours
FROM delay_events
