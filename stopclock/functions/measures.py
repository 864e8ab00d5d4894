"""The on-time definition and metric helpers shared by the reports."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from stopclock.functions import ColumnOrName, as_column


@dataclass(frozen=True)
class Tolerance:
    """How early and how late a vehicle may be and still be on time. Both limits are inclusive."""

    early_seconds: int
    late_seconds: int

    def on_time(self, delay: ColumnOrName = "delay_seconds") -> Column:
        return as_column(delay).between(-self.early_seconds, self.late_seconds)

    def early(self, delay: ColumnOrName = "delay_seconds") -> Column:
        return as_column(delay) < -self.early_seconds

    def late(self, delay: ColumnOrName = "delay_seconds") -> Column:
        return as_column(delay) > self.late_seconds


# The conventional on-time window: from two minutes early to five minutes late.
DEFAULT_TOLERANCE = Tolerance(early_seconds=120, late_seconds=300)


def weighted_count_if(condition: Column) -> Column:
    """Like ``count_if``, but count each matching row ``weight`` times."""
    return F.sum(F.when(condition, F.col("weight")).otherwise(0))


def rounded_ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide an integer by a positive integer, rounding half away from zero to one decimal place.

    Uses integer division so that floating-point error cannot affect how ties are rounded.
    """
    dividend = as_column(numerator).cast("decimal(32, 0)")
    divisor = as_column(denominator).cast("decimal(20, 0)")
    tenths = F.call_function("div", F.abs(dividend) * 20 + divisor, divisor * 2)
    return F.when(dividend < 0, -tenths).otherwise(tenths) / 10.0


def percent(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return ``part`` as a percentage of ``total``, rounded to one decimal place."""
    return rounded_ratio(as_column(part) * 100, total)


def wilson_interval(
    successes: ColumnOrName, trials: ColumnOrName, z: float
) -> tuple[Column, Column]:
    """Return the lower and upper Wilson score bounds for a proportion, exactly 0 and 1 at the extremes."""
    k = as_column(successes).cast("double")
    n = as_column(trials).cast("double")
    centre = (k + z * z / 2) / (n + z * z)
    margin = z * F.sqrt(k * (n - k) / n + z * z / 4) / (n + z * z)
    return (
        F.when(k == 0, 0.0).otherwise(centre - margin),
        F.when(k == n, 1.0).otherwise(centre + margin),
    )
