"""Calendar expressions over epidemiological year and week labels.

Year and week are treated as given labels, not ISO dates: week 53 exists
wherever the data has it.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def week_key(year: Column | str, week: Column | str) -> Column:
    """'2024-W07' from (2024, 7)."""
    return F.concat(_col(year).cast("string"), F.lit("-W"), F.lpad(_col(week).cast("string"), 2, "0"))


# Mean weeks per month, for labels that do not form a date.
WEEKS_PER_MONTH = 4.345


def week_to_month(year: Column | str, week: Column | str) -> Column:
    """Calendar month of 1 January plus 7 * (week - 1) days; a whole week goes to one month.

    Labels that do not form a date (a year outside 1..9999, or no week) fall
    back to the week's share of the year, clamped to 1..12, instead of failing.
    """
    y, w = _col(year), _col(week)
    start = F.make_date(y, F.lit(1), F.lit(1))
    by_date = F.month(F.date_add(start, (w - 1) * 7))
    by_share = F.least(F.greatest(F.floor((w - 1) / WEEKS_PER_MONTH).cast("int") + 1, F.lit(1)), F.lit(12))
    return F.when(y.between(1, 9999) & w.isNotNull(), by_date).otherwise(by_share)


def month_key(year: Column | str, month: Column | str) -> Column:
    """yyyymm as an integer."""
    return _col(year) * 100 + _col(month)


def year_of(month_key_col: Column | str) -> Column:
    return (_col(month_key_col) / 100).cast("int")


def month_of(month_key_col: Column | str) -> Column:
    return (_col(month_key_col) % 100).cast("int")


def month_index(month_key_col: Column | str) -> Column:
    """Months since year 0, so that consecutive calendar months differ by one."""
    return year_of(month_key_col) * 12 + month_of(month_key_col) - 1


def month_from_index(index: Column | str) -> Column:
    """Inverse of :func:`month_index`."""
    i = _col(index)
    return (F.floor(i / 12) * 100 + (i % 12) + 1).cast("int")


def week_ordinal(year: Column | str, week: Column | str) -> Column:
    """year * 53 + week: a sort key for weeks, with gaps."""
    return _col(year) * 53 + _col(week)


def cyclic(c: Column | str, period: int) -> tuple[Column, Column]:
    """sin and cos of 2 pi x / period."""
    angle = _col(c).cast("double") * (2.0 * math.pi / period)
    return F.sin(angle), F.cos(angle)
