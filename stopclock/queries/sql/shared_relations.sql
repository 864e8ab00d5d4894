-- Relations that the other statements build on. This text is put in front of each of them.
WITH
-- Timetable rows with their numbers parsed; malformed text gives null.
calls AS (
    SELECT
        trip_id,
        stop_id,
        CASE WHEN regexp_full_match(stop_sequence, ' *[+-]?[0-9]{1,18} *')
            THEN try_cast(trim(stop_sequence) AS BIGINT) END AS call_sequence,
        CASE WHEN regexp_full_match(arrival_time, ' *[0-9]{1,2}(:[0-9]{1,2}){2} *')
            THEN try_cast(string_split(trim(arrival_time), ':') AS BIGINT[]) END AS arrival_parts,
        CASE WHEN regexp_full_match(departure_time, ' *[0-9]{1,2}(:[0-9]{1,2}){2} *')
            THEN try_cast(string_split(trim(departure_time), ':') AS BIGINT[]) END AS departure_parts,
        arrival_parts[1] * 3600 + arrival_parts[2] * 60 + arrival_parts[3] AS arrival_clock,
        departure_parts[1] * 3600 + departure_parts[2] * 60 + departure_parts[3] AS departure_clock
    FROM stop_times
),
-- History rows with their service date and their epochs as New York wall-clock times.
predictions AS (
    SELECT
        *,
        CASE WHEN regexp_full_match(start_date, '[0-9]{8}') AND start_date >= '0001'
            THEN CAST(try_strptime(start_date, '%Y%m%d') AS DATE) END AS service_date,
        list_transform(
            [arrival_time, departure_time, feed_timestamp],
            lambda moment: timezone(
                'America/New_York',
                to_timestamp(CASE WHEN moment BETWEEN -2208988800 AND 253370764799 THEN moment END)
            )
        ) AS local_times
    FROM trip_updates
),
matches AS (
    SELECT
        *,
        service_date + to_seconds(arrival_clock) AS due_arrival,
        service_date + to_seconds(departure_clock) AS due_departure,
        date_diff('second', due_arrival, local_times[1]) AS delay,
        date_diff('second', due_departure, local_times[2]) AS departure_delay,
        CAST(hour(due_arrival) AS INTEGER) AS scheduled_hour,
        delay BETWEEN -120 AND 300 AS on_time
    FROM predictions JOIN calls USING (trip_id, stop_id)
),
delay_events AS (
    SELECT * FROM matches WHERE delay IS NOT NULL
),
identified AS (
    SELECT * FROM predictions
    WHERE service_date IS NOT NULL AND trip_id <> '' AND stop_id <> '' AND stop_sequence <> 0
),
visits AS (
    SELECT * FROM identified
    QUALIFY 1 = row_number() OVER (
        PARTITION BY start_date, trip_id, stop_id, stop_sequence
        ORDER BY feed_timestamp DESC NULLS LAST, ingested_at DESC NULLS LAST, route_id DESC NULLS LAST,
            direction_id DESC NULLS LAST, start_time DESC NULLS LAST, vehicle_id DESC NULLS LAST,
            arrival_time DESC NULLS LAST, departure_time DESC NULLS LAST, schedule_relationship DESC NULLS LAST
    )
),
timed_visits AS (
    SELECT *
    FROM visits
    JOIN (
        SELECT trip_id, stop_id, call_sequence AS stop_sequence,
            min(arrival_clock) AS arrival_clock, min(departure_clock) AS departure_clock
        FROM calls GROUP BY ALL
    ) USING (trip_id, stop_id, stop_sequence)
),
scored_visits AS (
    SELECT
        *,
        service_date + to_seconds(arrival_clock) AS due_arrival,
        date_diff('second', due_arrival, local_times[1]) AS delay,
        CAST(hour(due_arrival) AS INTEGER) AS scheduled_hour,
        delay BETWEEN -120 AND 300 AS on_time
    FROM timed_visits
    WHERE arrival_time <> 0 AND delay IS NOT NULL
),
calendar_exceptions AS (
    SELECT service_id,
        CASE WHEN regexp_full_match(date, '[0-9]{8}')
            THEN CAST(try_strptime(date, '%Y%m%d') AS DATE) END AS service_date,
        regexp_extract(exception_type, '^ *\+?0{0,17}([12]) *$', 1) AS kind
    FROM calendar_dates
),
active_days AS (
    SELECT service_id, CAST(day AS DATE) AS service_date
    FROM (
        SELECT *, unnest(generate_series(
            CASE WHEN regexp_full_match(start_date, '[0-9]{8}')
                THEN CAST(try_strptime(start_date, '%Y%m%d') AS DATE) END,
            CASE WHEN regexp_full_match(end_date, '[0-9]{8}')
                THEN CAST(try_strptime(end_date, '%Y%m%d') AS DATE) END,
            INTERVAL 1 DAY
        )) AS day
        FROM calendar
    )
    WHERE regexp_full_match(
        [monday, tuesday, wednesday, thursday, friday, saturday, sunday][isodow(day)], ' *\+?0{0,17}1 *'
    )
    UNION
    SELECT service_id, service_date FROM calendar_exceptions WHERE kind = '1' AND service_date IS NOT NULL
    EXCEPT
    SELECT service_id, service_date FROM calendar_exceptions WHERE kind = '2'
)
