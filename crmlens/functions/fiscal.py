"""Fiscal calendar.

The CRM's ``THIS_FISCAL_YEAR`` depends on the service's calendar and today's
date. Here both are parameters: the fiscal year containing ``as_of`` is the
twelve months starting at the latest first day of ``start_month`` on or before
``as_of``. Bounds are computed on the driver and applied as literal date
ranges, so they reach the Parquet scan as pushed filters.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Reporting date of the packaged jobs when the caller gives none: inside
# fiscal year 2026, the year the landed extracts were pulled for.
DEFAULT_AS_OF = dt.date(2026, 6, 30)
DEFAULT_FISCAL_START_MONTH = 1


def as_date(value: dt.date | dt.datetime | str) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value)[:10])


def fiscal_year_bounds(
    as_of: dt.date | str = DEFAULT_AS_OF, start_month: int = DEFAULT_FISCAL_START_MONTH
) -> tuple[dt.date, dt.date]:
    """Half-open ``[start, end)`` of the fiscal year holding ``as_of``."""
    if not 1 <= start_month <= 12:
        raise ValueError("start_month must be 1..12")
    day = as_date(as_of)
    year = day.year if day.month >= start_month else day.year - 1
    start = dt.date(year, start_month, 1)
    return start, dt.date(year + 1, start_month, 1)


def in_fiscal_year(
    col: Column, as_of: dt.date | str = DEFAULT_AS_OF, start_month: int = DEFAULT_FISCAL_START_MONTH
) -> Column:
    start, end = fiscal_year_bounds(as_of, start_month)
    return (col >= F.lit(start)) & (col < F.lit(end))


def month_ends(
    as_of: dt.date | str = DEFAULT_AS_OF, start_month: int = DEFAULT_FISCAL_START_MONTH
) -> list[dt.date]:
    """The last day of each month of the fiscal year holding ``as_of``."""
    start, _ = fiscal_year_bounds(as_of, start_month)
    out, year, month = [], start.year, start.month
    for _ in range(12):
        year, month = (year + 1, 1) if month == 12 else (year, month + 1)
        out.append(dt.date(year, month, 1) - dt.timedelta(days=1))
    return out
