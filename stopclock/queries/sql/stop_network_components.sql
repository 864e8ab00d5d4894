WITH RECURSIVE served AS MATERIALIZED (
    SELECT DISTINCT trip_id, stop_id FROM stop_times WHERE trip_id IS NOT NULL AND stop_id IS NOT NULL
),
links AS MATERIALIZED (
    SELECT DISTINCT a.stop_id, b.stop_id AS neighbour FROM served AS a JOIN served AS b USING (trip_id)
),
reach AS (
    SELECT DISTINCT stop_id AS source, stop_id FROM served
    UNION
    SELECT source, neighbour FROM reach JOIN links USING (stop_id) WHERE source < neighbour
),
members AS (
    SELECT stop_id, min(source) AS network_id FROM reach GROUP BY stop_id
)
SELECT stop_id, network_id, stop_count, trip_count
FROM members
JOIN (
    SELECT network_id, count(DISTINCT stop_id) AS stop_count, count(DISTINCT trip_id) AS trip_count
    FROM members JOIN served USING (stop_id) GROUP BY network_id
) USING (network_id)
