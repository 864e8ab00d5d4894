"""Parse string fields from timetables and feeds into typed values.

Spark's casts are more lenient than these formats (``NaN``, ``1d``, ``2026-1-1``), so each parser validates
the format first. Malformed values become null; ``operators.quality.find_malformed_values`` reports them.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from stopclock.functions import ColumnOrName, as_column

INTEGER_PATTERN = r"\A *[+-]?[0-9]{1,18} *\z"
DECIMAL_PATTERN = r"\A *[+-]?[0-9]{1,18}(\.[0-9]*)?([eE][+-]?[0-9]+)? *\z"
CLOCK_PATTERN = r"\A *[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2} *\z"
SERVICE_DATE_PATTERN = r"\A(?!0000)[0-9]{8}\z"


def text_is_set(column: ColumnOrName) -> Column:
    """Return false for null and for the empty string, the feed's default for an unset string field."""
    return as_column(column).isNotNull() & (as_column(column) != "")


def number_is_set(column: ColumnOrName) -> Column:
    """Return false for null and for 0, the feed's default for an unset numeric field."""
    return as_column(column).isNotNull() & (as_column(column) != 0)


def parse_integer(column: ColumnOrName) -> Column:
    """Parse a signed integer of up to 18 digits."""
    text = as_column(column)
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def parse_decimal(column: ColumnOrName) -> Column:
    """Parse a number with an optional fraction and exponent as a double."""
    text = as_column(column)
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def parse_service_date(column: ColumnOrName) -> Column:
    """Parse a valid calendar date in ``YYYYMMDD`` format."""
    text = as_column(column)
    iso_date = F.concat_ws("-", text.substr(1, 4), text.substr(5, 2), text.substr(7, 2))
    # Fast path, since this runs on every history row: an 8-byte string that casts to at least 10,000,000 must be
    # all digits, so the slower regex is only needed for years before 1000.
    is_digits = (text.try_cast("int") >= 10_000_000) | text.rlike(SERVICE_DATE_PATTERN)
    return F.when((F.octet_length(text) == 8) & is_digits, iso_date.try_cast("date"))


def _split_clock_fields(text: Column) -> list[Column]:
    return [
        F.substring_index(F.substring_index(text, ":", position), ":", -1).try_cast(
            "bigint"
        )
        for position in (1, 2, 3)
    ]


def parse_clock_parts(column: ColumnOrName) -> list[Column]:
    """Parse a service-day time into hour, minute and second. The hour may exceed 23, as in ``25:30:00``."""
    text = as_column(column)
    return [
        F.when(text.rlike(CLOCK_PATTERN), field) for field in _split_clock_fields(text)
    ]


def clock_seconds(
    hour: ColumnOrName, minute: ColumnOrName, second: ColumnOrName
) -> Column:
    """Convert hour, minute and second to seconds since midnight at the start of the service day."""
    return as_column(hour) * 3600 + as_column(minute) * 60 + as_column(second)


def parse_clock(column: ColumnOrName) -> Column:
    """Parse a service-day time into seconds since midnight."""
    text = as_column(column)
    return F.when(text.rlike(CLOCK_PATTERN), clock_seconds(*_split_clock_fields(text)))
