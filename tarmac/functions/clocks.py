"""Clock arithmetic on HHMM and minute-of-day columns.

All functions take and return ``Column`` expressions, so they stay inside
whole-stage code generation and work the same on batch and streaming frames.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTES_PER_DAY = 1440
HALF_DAY = 720


def clock_to_minutes(hhmm: Column | str) -> Column:
    """HHMM clock to minutes after midnight: ``floor(v / 100) * 60 + v % 100``.

    Unvalidated on purpose: the source data uses 2400 for midnight (giving
    1440), and out-of-range clocks keep their arithmetic value (975 gives 615)
    so that established results stay reproducible. Null stays null. The
    remainder takes the sign of ``v``, so -5 gives -65. Returns bigint.
    """
    c = F.col(hhmm) if isinstance(hhmm, str) else hhmm
    return F.floor(c / 100) * 60 + (c % 100)


def wrap_midnight(delay: Column | str) -> Column:
    """Fold a minute difference into -720..719, undoing midnight crossings.

    ``pmod(d + 720, 1440) - 720``: due at 1430 and arriving at 20 gives 30
    instead of -1410. Null stays null. The result keeps the input's type.
    """
    d = F.col(delay) if isinstance(delay, str) else delay
    return F.pmod(d + HALF_DAY, F.lit(MINUTES_PER_DAY)) - HALF_DAY


def clock_delay(actual: Column | str, scheduled: Column | str, wrap: bool = False) -> Column:
    """Delay in minutes as actual minus scheduled minute clock.

    Without ``wrap`` midnight is ignored (scheduled 2350, actual 0020 gives
    -1410), the established definition of the clean table's delays; with
    ``wrap`` the difference is folded by :func:`wrap_midnight`.
    """
    a = F.col(actual) if isinstance(actual, str) else actual
    s = F.col(scheduled) if isinstance(scheduled, str) else scheduled
    diff = a - s
    return wrap_midnight(diff) if wrap else diff
