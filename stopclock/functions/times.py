"""Time arithmetic between a UTC feed and a timetable in local time.

Both are converted to *wall-clock seconds*: local time as seconds since 1970-01-01 00:00. A delay is then
an integer subtraction. This is several times faster than ``convert_timezone``, which resolves its time zones
for every row, and unlike ``timestamp_diff`` it does not depend on the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from stopclock.functions import ColumnOrName, as_column

DEFAULT_ZONE = "America/New_York"
POLL_SECONDS = 15 * 60
HOUR = 3600
DAY = 24 * HOUR

# First second of 1900 to last second of 9998. Values outside this range, such as epoch milliseconds, are invalid.
EPOCH_RANGE = (-2_208_988_800, 253_370_764_799)


def valid_epoch(epoch: ColumnOrName) -> Column:
    """Return the epoch, or null if it is outside the supported timestamp range."""
    return F.when(as_column(epoch).between(*EPOCH_RANGE), as_column(epoch))


def to_wall_clock_seconds(epoch: ColumnOrName, zone: str) -> Column:
    """Convert epoch seconds to wall-clock seconds in ``zone``, accounting for daylight saving time."""
    return F.unix_seconds(
        F.from_utc_timestamp(F.timestamp_seconds(valid_epoch(epoch)), zone)
    )


def midnight_seconds(date: ColumnOrName) -> Column:
    """Return the start of a date in wall-clock seconds."""
    return F.unix_date(date).cast("bigint") * DAY


def service_day_epoch(date: ColumnOrName, zone: str) -> Column:
    """Return the epoch that a service day's GTFS times are relative to: local noon minus twelve hours.

    This is midnight except on the two daylight saving transition days each year.
    """
    noon = F.timestamp_seconds(midnight_seconds(date) + DAY // 2)
    return F.unix_seconds(F.to_utc_timestamp(noon, zone)) - DAY // 2


def to_timestamp(seconds: ColumnOrName) -> Column:
    """Convert seconds since 1970-01-01 00:00 to a ``TIMESTAMP_NTZ``."""
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + as_column(seconds).cast(
        "interval second"
    )


def to_seconds(timestamp: ColumnOrName) -> Column:
    """Convert a ``TIMESTAMP_NTZ`` to seconds since 1970-01-01 00:00, truncating fractional seconds."""
    ts = as_column(timestamp)
    time_of_day = F.hour(ts) * HOUR + F.minute(ts) * 60 + F.second(ts)
    return midnight_seconds(ts.cast("date")) + time_of_day


def utc_date(epoch: ColumnOrName) -> Column:
    """Return the UTC date of an epoch. Out-of-range values are clamped to ``EPOCH_RANGE``."""
    min_epoch, max_epoch = (F.lit(bound) for bound in EPOCH_RANGE)
    return to_timestamp(
        F.least(F.greatest(as_column(epoch), min_epoch), max_epoch)
    ).cast("date")


def floor_to(seconds: ColumnOrName, step: int) -> Column:
    """Round ``seconds`` down to a multiple of ``step``."""
    return as_column(seconds) - F.pmod(as_column(seconds), F.lit(step))


def hour_of_day(seconds: ColumnOrName) -> Column:
    """Return the hour (0 to 23) of wall-clock or service-day seconds. For example, 25:30:00 is in hour 1."""
    return (F.pmod(as_column(seconds), F.lit(DAY)) / HOUR).cast("int")


def is_weekend(date: ColumnOrName) -> Column:
    """Return true for Saturdays and Sundays."""
    return F.weekday(date) >= 5


def format_utc_timestamp(timestamp: ColumnOrName) -> Column:
    """Format a UTC timestamp for use in file names, e.g. ``20261104T211503Z``."""
    truncated = as_column(timestamp).cast("string").substr(1, 19)
    return F.concat(F.translate(truncated, " -:", "T"), F.lit("Z"))


def parse_utc_label(name: ColumnOrName) -> Column:
    """Extract the timestamp written by ``format_utc_timestamp`` from a file name, or null if there is none."""
    label = F.regexp_extract(name, "([0-9]{8}T[0-9]{6})Z", 1)
    iso = F.regexp_replace(label, "(....)(..)(..)T(..)(..)(..)", "$1-$2-$3 $4:$5:$6")
    return iso.try_cast("timestamp_ntz")
