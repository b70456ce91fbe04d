"""Month arithmetic.

Report dates are month-ends.  Month shifts always go through ``last_day`` so
that one month back from 30 April is 31 March, not 30 March.  The integer
month index ``year * 12 + month - 1`` is used wherever months are compared or
windowed, because it has no gaps and no day-of-month effects.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_end(c) -> Column:
    """Last day of the month of a date or timestamp."""
    return F.last_day(F.to_date(_col(c)))


def month_start(c) -> Column:
    return F.trunc(_col(c), "month")


def shift_month_end(c, months) -> Column:
    """Month-end ``months`` months after (or before) the month of ``c``."""
    m = months if isinstance(months, Column) else F.lit(int(months))
    return F.last_day(F.add_months(F.to_date(_col(c)), m))


def month_index(c) -> Column:
    """Gap-free integer index of the month: year * 12 + month - 1."""
    d = _col(c)
    return F.year(d) * 12 + F.month(d) - 1


def month_from_index(c) -> Column:
    """Month-end date of a month index."""
    idx = _col(c)
    year = F.floor(idx / 12).cast("int")
    month = (idx - year * 12 + 1).cast("int")
    return F.last_day(F.make_date(year, month, F.lit(1)))


def parse_month(c) -> Column:
    """``YYYY-MM`` text to its month-end date; unreadable text gives null."""
    return F.last_day(F.try_to_date(F.concat(F.trim(_col(c)), F.lit("-01")), "yyyy-MM-dd"))


def as_date(value) -> _dt.date:
    """Accept ``date`` or ISO text for date parameters."""
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(str(value))


def add_months_py(d, months: int) -> _dt.date:
    """Month-end ``months`` after the month of ``d`` (plain Python, for parameters)."""
    d = as_date(d)
    idx = d.year * 12 + d.month - 1 + months
    year, month = divmod(idx, 12)
    month += 1
    nxt = _dt.date(year + (month == 12), month % 12 + 1, 1)
    return nxt - _dt.timedelta(days=1)
