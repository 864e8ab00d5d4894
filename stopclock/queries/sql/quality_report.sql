SELECT *, failures = 0 AS passed
FROM (
    VALUES
        ('stg_stops', 'stop_id', 'not_null', (SELECT count(*) - count(stop_id) FROM stops)),
        ('stg_trips', 'trip_id', 'not_null', (SELECT count(*) - count(trip_id) FROM trips)),
        ('stg_trip_updates', 'trip_id', 'not_null', (SELECT count(*) - count(trip_id) FROM trip_updates)),
        ('stg_trip_updates', 'stop_id', 'not_null', (SELECT count(*) - count(stop_id) FROM trip_updates)),
        ('stg_stops', 'stop_id', 'unique',
            (SELECT count(*) FROM (SELECT stop_id FROM stops GROUP BY stop_id HAVING count(stop_id) > 1))),
        ('stg_trips', 'trip_id', 'unique',
            (SELECT count(*) FROM (SELECT trip_id FROM trips GROUP BY trip_id HAVING count(trip_id) > 1)))
) AS checks (model_name, column_name, check_name, failures)
