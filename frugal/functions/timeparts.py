"""Time conversions that do not depend on the session time zone.

All warehouse timestamps are ``timestamp_ntz`` holding UTC.  Converting through ``timestamp`` (with a
time zone) would shift values by the session zone, so these helpers stay in ``timestamp_ntz``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

_ISO_UTC = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?Z?$"


def epoch() -> Column:
    return F.lit(dt.datetime(1970, 1, 1)).cast("timestamp_ntz")


def from_epoch_ms(c: Column) -> Column:
    """Epoch milliseconds (UTC) to ``timestamp_ntz``."""
    return F.timestamp_add("MILLISECOND", c, epoch())


def from_iso_utc(c: Column) -> Column:
    """ISO-8601 text in UTC (``2024-03-14T08:42:52.823000Z``) to ``timestamp_ntz``; null if unreadable."""
    return F.when(c.rlike(_ISO_UTC), F.to_timestamp_ntz(F.regexp_replace(c, "Z$", "")))


def at_time(date_col: Column, hhmmss: str = "06:00:00") -> Column:
    """The ``timestamp_ntz`` of ``date_col`` at the given wall-clock time."""
    h, m, s = (int(x) for x in hhmmss.split(":"))
    return F.make_timestamp_ntz(F.year(date_col), F.month(date_col), F.dayofmonth(date_col),
                                F.lit(h), F.lit(m), F.lit(s))


def hours_between(later: Column, earlier: Column) -> Column:
    """Hours from ``earlier`` to ``later`` as a double, exact to the microsecond."""
    return F.timestamp_diff("MICROSECOND", earlier, later).cast("double") / 3.6e9
