"""Row-local feature expressions: labels, hour, calendar flags, day names."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from tarmac.schema import LABEL_DELAY_MINUTES, WEEKDAY_NAMES


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_late(delay: Column | str, threshold: int) -> Column:
    """True when ``delay`` is strictly above ``threshold``; false for null and NaN.

    Spark orders NaN above every number, so NaN is excluded explicitly.
    """
    d = _col(delay)
    return F.coalesce((d > threshold) & ~F.isnan(d.cast("double")), F.lit(False))


def delay_label(arr_delay: Column | str, threshold: int = LABEL_DELAY_MINUTES) -> Column:
    """Training label: 1 when the arrival delay is strictly above ``threshold``, else 0 (also null)."""
    return F.when(is_late(arr_delay, threshold), 1).otherwise(0).cast("int")


def departure_hour(crs_dep_minutes: Column | str, divisor: int = 100) -> Column:
    """The model's hour feature: ``floor(CRSDepTime / divisor)`` as bigint.

    The clean table holds minutes after midnight, so the default divisor of 100
    yields 0..14 rather than the clock hour; ``divisor=60`` gives the true hour.
    """
    return F.floor(_col(crs_dep_minutes) / divisor)


def summer_flag(month: Column | str) -> Column:
    """1 for June to August, else 0 (null and out-of-range months included)."""
    m = _col(month)
    return F.when((m >= 6) & (m <= 8), 1).otherwise(0).cast("int")


def holiday_flag(month: Column | str) -> Column:
    """1 for November and December, else 0."""
    m = _col(month)
    return F.when((m == 11) | (m == 12), 1).otherwise(0).cast("int")


def time_of_day(hour: Column | str) -> Column:
    """Day part from the hour feature: <6 → 0, <12 → 1, <18 → 2, otherwise (also null) 3."""
    h = _col(hour)
    return (
        F.when(h < 6, 0).when(h < 12, 1).when(h < 18, 2).otherwise(3).cast("int")
    )


def weekday_name(day_of_week: Column | str) -> Column:
    """Monday..Sunday for 1..7; null for null, 0, 8 or any other value."""
    names = F.create_map(*chain.from_iterable((F.lit(i + 1), F.lit(n)) for i, n in enumerate(WEEKDAY_NAMES)))
    return F.try_element_at(names, _col(day_of_week))
