SELECT stop_id, CAST(hour(local_times[1]) AS INTEGER) AS arrival_hour, count(*) AS visit_count,
    avg(dwell) AS mean_dwell_seconds, list(dwell ORDER BY dwell)[(count(*) * 90 + 99) // 100] AS p90_dwell_seconds
FROM (SELECT *, departure_time - arrival_time AS dwell FROM visits)
WHERE arrival_time <> 0 AND departure_time <> 0 AND dwell >= 0 AND schedule_relationship IS DISTINCT FROM 'SKIPPED'
GROUP BY 1, 2
