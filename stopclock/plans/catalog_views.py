"""SQL definitions of the seven models as persistent catalog views.

Persistent views are stored as SQL text, so the model logic is duplicated here; tests verify that both versions are
equivalent. The views query the warehouse paths directly because Spark lists those on every query, whereas it caches
the file listing of a catalog table. Every session therefore sees each load and refresh immediately, and no data is
copied.
"""

from stopclock import schemas
from stopclock.functions import parsing
from stopclock.functions.measures import Tolerance
from stopclock.functions.times import DAY, EPOCH_RANGE, HOUR
from stopclock.sources.warehouse import Warehouse

_EVENT_TYPES = ("arrival", "departure")


def _sql_literal(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


_SERVICE_DATE_SQL = f"""
    CASE WHEN octet_length(start_date) = 8
        AND (try_cast(start_date AS INT) >= 10000000 OR start_date RLIKE {_sql_literal(parsing.SERVICE_DATE_PATTERN)})
    THEN try_cast(concat_ws('-', left(start_date, 4), substr(start_date, 5, 2), right(start_date, 2)) AS DATE) END"""


def _raw_table_sql(warehouse: Warehouse, table_name: str) -> str:
    """Return the FROM clause reference for a raw table.

    Spark infers the schema from the first file in path order. An empty Parquet file is written to pin the schema, so
    the view stays valid when the table has no files or a timetable download is missing a column.
    """
    schema_dir = warehouse.root / f"columns/{table_name}"
    if not (schema_dir / "_SUCCESS").exists():
        warehouse.read(table_name).limit(0).write.parquet(
            schema_dir.path, mode="overwrite"
        )
    path_glob = schemas.quoted(
        f"{warehouse.root.qualified}/{{columns/{table_name},{table_name}.parquet}}"
    )
    return f"parquet.{path_glob} WITH ('recursiveFileLookup' = 'true', 'mergeSchema' = 'false')"


def _parse_column_sql(
    column: str, pattern: str, data_type: str, value_expr: str | None = None
) -> str:
    return f"CASE WHEN {column} RLIKE {_sql_literal(pattern)} THEN try_cast({value_expr or column} AS {data_type}) END"


def _rounded_ratio_sql(numerator: str, denominator: str) -> str:
    tenths = f"(abs(CAST({numerator} AS DECIMAL(32, 0))) * 20 + {denominator}) div ({denominator} * 2)"
    return f"if({numerator} < 0, -1, 1) * ({tenths}) / 10D"


def _valid_epoch_sql(epoch: str) -> str:
    min_epoch, max_epoch = EPOCH_RANGE
    return f"CASE WHEN {epoch} BETWEEN {min_epoch} AND {max_epoch} THEN {epoch} END"


def _delay_histograms_sql(warehouse: Warehouse, database: str, zone: str) -> str:
    """Return the SQL for both marts' delay histograms, using times in integer seconds as in ``operators.events``.

    A query that reads both marts scans and shuffles the history only once. The ``explode`` calls block predicate
    pushdown, which would parse each row a second time.
    """
    wall_clock_seconds = f"unix_seconds(from_utc_timestamp(timestamp_seconds({_valid_epoch_sql('arrival_time')}), {_sql_literal(zone)}))"
    return f"""
        SELECT route_id, scheduled_hour, delay, sum(weight) AS weight,
            if(grouping(route_id) = 0, 'route_id', 'scheduled_hour') AS grouped_by
        FROM (
            SELECT /*+ SHUFFLE_HASH(calls) */
                route_id, int(scheduled div {HOUR} % 24) AS scheduled_hour, predicted - scheduled AS delay, weight
            FROM (
                SELECT trip_id, stop_id, route_id,
                    explode(array({wall_clock_seconds} - unix_date({_SERVICE_DATE_SQL}) * {DAY}L)) AS predicted
                FROM {_raw_table_sql(warehouse, "trip_updates")} WHERE arrival_time IS NOT NULL
            ) updates JOIN (
                SELECT trip_id, stop_id, scheduled, count(*) AS weight
                FROM {database}.stg_stop_times
                LATERAL VIEW explode(array(arrival_hour * 3600 + arrival_minute * 60 + arrival_second)) AS scheduled
                GROUP BY trip_id, stop_id, scheduled
            ) calls USING (trip_id, stop_id)
            WHERE predicted IS NOT NULL AND scheduled IS NOT NULL
        )
        GROUP BY GROUPING SETS ((route_id, delay), (scheduled_hour, delay))"""


def _mart(
    histograms_sql: str, group_key: str, order_by: str, tolerance: Tolerance
) -> str:
    on_time_count = f"sum(if(delay BETWEEN {-tolerance.early_seconds:d} AND {tolerance.late_seconds:d}, weight, 0))"
    return f"""
        SELECT {group_key}, sum(weight) AS total_stop_events,
            {_rounded_ratio_sql("sum(CAST(delay AS DECIMAL(13, 0)) * weight)", "sum(weight)")} AS avg_delay_seconds,
            (double(min(delay) FILTER (WHERE reached * 2 >= total)) + min(delay) FILTER (WHERE reached * 2 > total)) / 2
                AS median_delay_seconds,
            {on_time_count} AS on_time_count,
            {_rounded_ratio_sql(f"100 * {on_time_count}", "sum(weight)")} AS pct_on_time
        FROM (
            SELECT {group_key}, delay, weight,
                sum(weight) OVER (PARTITION BY {group_key} ORDER BY delay ROWS UNBOUNDED PRECEDING) AS reached,
                sum(weight) OVER (PARTITION BY {group_key}) AS total
            FROM ({histograms_sql}) WHERE grouped_by = '{group_key}'
        )
        GROUP BY {group_key} ORDER BY {order_by}"""


def build_view_statements(
    warehouse: Warehouse, database: str, tolerance: Tolerance, zone: str
) -> dict[str, str]:
    """Return each model's SELECT statement in dependency order. Upstream models are read from ``database``."""

    def parse_integer_sql(column: str) -> str:
        return f"{_parse_column_sql(column, parsing.INTEGER_PATTERN, 'BIGINT')} AS {column}"

    def parse_decimal_sql(column: str) -> str:
        return f"{_parse_column_sql(column, parsing.DECIMAL_PATTERN, 'DOUBLE')} AS {column}"

    def to_local_time_sql(epoch: str) -> str:
        interval = f"CAST({_valid_epoch_sql(epoch)} AS INTERVAL SECOND)"
        return f"convert_timezone('UTC', {_sql_literal(zone)}, TIMESTAMP_NTZ '1970-01-01 00:00:00' + {interval})"

    time_part_columns = ", ".join(
        _parse_column_sql(
            f"{event_type}_time",
            parsing.CLOCK_PATTERN,
            "BIGINT",
            f"split_part({event_type}_time, ':', {position})",
        )
        + f" AS {event_type}_{unit}"
        for event_type in _EVENT_TYPES
        for position, unit in enumerate(("hour", "minute", "second"), start=1)
    )
    midnight = f"CAST({_SERVICE_DATE_SQL} AS TIMESTAMP_NTZ)"
    histograms_sql = _delay_histograms_sql(warehouse, database, zone)
    timing_columns = ", ".join(
        f"""{midnight} + CAST({event_type}_hour * 3600 + {event_type}_minute * 60 + {event_type}_second AS INTERVAL SECOND)
                AS scheduled_{event_type}_timestamp,
            {event_type}_timestamp AS actual_{event_type}_timestamp,
            CAST({event_type}_timestamp - scheduled_{event_type}_timestamp AS BIGINT) AS {event_type}_delay_seconds"""
        for event_type in _EVENT_TYPES
    )
    return {
        "stg_stops": f"""
            SELECT stop_id, stop_name, {parse_decimal_sql("stop_lat")}, {parse_decimal_sql("stop_lon")}, municipality, wheelchair_boarding
            FROM {_raw_table_sql(warehouse, "stops")}""",
        "stg_trips": f"""
            SELECT trip_id, route_id, service_id, trip_headsign, {parse_integer_sql("direction_id")}
            FROM {_raw_table_sql(warehouse, "trips")}""",
        "stg_stop_times": f"""
            SELECT trip_id, stop_id, {parse_integer_sql("stop_sequence")}, {time_part_columns} FROM {_raw_table_sql(warehouse, "stop_times")}""",
        "stg_trip_updates": f"""
            SELECT trip_id, route_id, direction_id, start_date, start_time, vehicle_id, stop_id, stop_sequence,
                {to_local_time_sql("arrival_time")} AS arrival_timestamp, {to_local_time_sql("departure_time")} AS departure_timestamp,
                {to_local_time_sql("feed_timestamp")} AS feed_timestamp, schedule_relationship, ingested_at
            FROM {_raw_table_sql(warehouse, "trip_updates")}""",
        # Table sizes can change after the view is created, so use a shuffle hash join rather than a broadcast.
        "int_trip_performance": f"""
            SELECT /*+ SHUFFLE_HASH(calls) */
                trip_id, route_id, direction_id, stop_id, updates.stop_sequence, vehicle_id, schedule_relationship,
                {timing_columns}
            FROM {database}.stg_trip_updates updates JOIN {database}.stg_stop_times calls USING (trip_id, stop_id)""",
        "on_time_performance_by_route": _mart(
            histograms_sql, "route_id", "pct_on_time, route_id", tolerance
        ),
        "on_time_performance_by_hour": _mart(
            histograms_sql, "scheduled_hour", "scheduled_hour", tolerance
        ),
    }
