SELECT 'stg_stops' AS model_name, 'stop_id' AS column_name, stop_id AS id_value, count(*) AS row_count
FROM stops GROUP BY stop_id HAVING count(stop_id) > 1
UNION ALL
SELECT 'stg_trips', 'trip_id', trip_id, count(*) FROM trips GROUP BY trip_id HAVING count(trip_id) > 1
