SELECT
    trip_id, route_id, service_id, trip_headsign,
    CASE WHEN regexp_full_match(direction_id, ' *[+-]?[0-9]{1,18} *')
        THEN try_cast(trim(direction_id) AS BIGINT) END AS direction_id
FROM trips
