SELECT *, date_diff('second', gap_start, gap_end) AS gap_seconds, (gap_seconds + 450) // 900 - 1 AS missed_polls
FROM (
    SELECT loaded AS gap_start, lead(loaded) OVER (ORDER BY loaded) AS gap_end
    FROM (SELECT DISTINCT date_trunc('second', ingested_at) AS loaded FROM trip_updates)
)
WHERE gap_seconds > 1800
