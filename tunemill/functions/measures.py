"""Column expressions for the average listening time published in the KPI tables."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def at_least_one(count: Column | str) -> Column:
    """Return ``count``, or 1 where it is null or not positive."""
    return F.greatest(count, F.lit(1))


def seconds_per_listener(guard_zero: bool = True) -> Column:
    """Return ``total_listening_time`` divided by ``unique_listeners``, in seconds.

    For a group with no listeners, divide by 1, or return null if ``guard_zero`` is false.
    """
    listener_count = (
        at_least_one("unique_listeners") if guard_zero else F.col("unique_listeners")
    )
    return (F.try_divide("total_listening_time", listener_count) / 1000).alias(
        "avg_listening_time_per_user"
    )


def exact_seconds_per_listener() -> Column:
    """Return the zero-guarded average seconds per listener as a decimal, rounded half away from zero to six places.

    Uses decimal arithmetic on the two integer columns, because a double could round exact ties the wrong way.
    """
    decimal_type = "decimal(19,0)"
    avg_millis = F.col("total_listening_time").cast(decimal_type) / at_least_one(
        "unique_listeners"
    ).cast(decimal_type)
    avg_seconds = F.round(avg_millis, 3) * F.lit(Decimal("0.001"))
    return avg_seconds.try_cast("decimal(20,6)").alias("avg_listening_time_per_user")
