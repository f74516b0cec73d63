"""Parse cell text as numbers and cast numbers to the mart's decimal types."""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from peermart.model import METRICS, Metric

# Possessive quantifiers avoid backtracking, so both patterns match in linear time.
_NUMBER_PATTERN = r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
_LOCALE_NUMBER_PATTERN = r"\A[+-]?(?:[0-9]{1,3}(?:\.[0-9]{3})++|[0-9]++)(?:,[0-9]++)?\z"


def finite_or_null(value: Column) -> Column:
    """Replace infinities and NaN (which Spark orders above infinity) with null."""
    return F.when(F.abs(value) < math.inf, value)


def parse_number(text: Column) -> Column:
    """Parse plain or scientific notation as a finite double. Return null for anything else.

    A cast alone would also accept ``1d``, ``0x1p3`` and ``NaN``.
    """
    return F.when(text.rlike(_NUMBER_PATTERN), finite_or_null(text.try_cast("double")))


def parse_local_number(text: Column) -> Column:
    """Parse like ``parse_number``, but also accept ``85,5``, ``1.234,5`` and ``85 %``."""
    stripped = F.rtrim(F.regexp_replace(F.trim(text), r"%\z", ""))
    normalized = F.translate(stripped, ",.", ".")
    locale_value = F.when(
        stripped.rlike(_LOCALE_NUMBER_PATTERN),
        finite_or_null(normalized.try_cast("double")),
    )
    return F.coalesce(parse_number(stripped), locale_value)


def percent_change(current: Column, previous: Column) -> Column:
    """Return the percent change, or null if ``previous`` is null or zero."""
    return F.try_divide(100 * (current - previous), previous)


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp the value to the range ``[low, high]``, preserving nulls."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def cast_metrics() -> list[Column]:
    """Cast the twelve raw metrics to their mart types. Missing or overflowing values become null.

    Spark rounds a double's decimal string half away from zero, so 1.00005 becomes 1.0001.
    """
    return [F.expr(f"try_cast({m.name} AS {m.sql_type}) AS {m.name}") for m in METRICS]


def any_metric_overflows() -> Column:
    """Check whether any raw metric in the row is infinite or overflows its mart type."""
    return F.expr(f"({' OR '.join(map(_overflow_condition, METRICS))}) IS TRUE")


def overflowing_metrics() -> Column:
    """Return the comma-separated names of the raw metrics that overflow, or null if none do."""
    name_exprs = ", ".join(
        f"if({_overflow_condition(m)}, '{m.name}', NULL)" for m in METRICS
    )
    return F.expr(f"nullif(concat_ws(',', {name_exprs}), '')")


def _overflow_condition(metric: Metric) -> str:
    """Build a SQL predicate that is true when the metric overflows its mart type.

    Comparing against the smallest value that rounds out of range avoids a decimal cast.
    """
    half_step = Decimal(5).scaleb(-metric.scale - 1)
    limit = 10 ** (metric.precision - metric.scale) - half_step
    return f"abs(nanvl({metric.name}, 0D)) >= {limit}D"
