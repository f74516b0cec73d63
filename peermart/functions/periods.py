"""Column expressions for monthly periods, each represented by the first day of the month."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MONTH_HEADER_PATTERN = r"\A(?!0000)[0-9]{4}-(?:0?[1-9]|1[0-2])\z"


def month_start(year: Column, month: Column) -> Column:
    """Return the first day of the month, or null unless year is 1-9999 and month is 1-12."""
    return F.when(
        year.between(1, 9999) & month.between(1, 12), F.make_date(year, month, F.lit(1))
    )


def parse_month_header(header: Column) -> Column:
    """Parse a header such as ``2018-03`` or ``2018-3`` as a period. Return null otherwise."""
    return F.when(header.rlike(_MONTH_HEADER_PATTERN), header.try_cast("date"))


def period_parts(period: str = "period") -> list[Column]:
    """Extract ``year`` and ``month`` columns from a period."""
    return [F.year(period).alias("year"), F.month(period).alias("month")]


def month_number(period: str = "period") -> Column:
    """Return a sequential index that increases by one each calendar month."""
    return F.year(period) * 12 + F.month(period)


def month_label(period: str = "period") -> Column:
    return F.date_format(period, "yyyy-MM")


def quarter_label(period: str = "period") -> Column:
    return F.date_format(period, "yyyy-'Q'Q")


def year_label(period: str = "period") -> Column:
    return F.date_format(period, "yyyy")
