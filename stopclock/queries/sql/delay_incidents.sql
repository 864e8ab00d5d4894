WITH RECURSIVE severe AS MATERIALIZED (
    SELECT row_number() OVER (ORDER BY arrival_time, start_date, trip_id, stop_id, stop_sequence) AS id,
        arrival_time, start_date, trip_id, stop_id, stop_sequence
    FROM scored_visits WHERE delay > 600
),
links AS MATERIALIZED (
    SELECT a.id, b.id AS neighbour FROM severe AS a JOIN severe AS b USING (stop_id)
    WHERE abs(a.arrival_time - b.arrival_time) <= 900
    UNION
    SELECT a.id, b.id FROM severe AS a JOIN severe AS b USING (start_date, trip_id)
    WHERE abs(a.arrival_time - b.arrival_time) <= 900
),
reach AS (
    SELECT id AS source, id FROM severe
    UNION
    SELECT source, neighbour FROM reach JOIN links USING (id) WHERE source < neighbour
),
incidents AS (
    SELECT earliest AS id, max(arrival_time) AS last_arrival_time, count(*) AS visit_count,
        count(DISTINCT trip_id) AS trip_count, count(DISTINCT stop_id) AS stop_count
    FROM severe JOIN (SELECT id, min(source) AS earliest FROM reach GROUP BY id) USING (id)
    GROUP BY earliest
)
SELECT arrival_time AS first_arrival_time, * EXCLUDE (id, arrival_time)
FROM severe JOIN incidents USING (id)
WHERE trip_count >= 2
