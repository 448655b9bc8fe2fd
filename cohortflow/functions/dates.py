"""Calendar arithmetic on date columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def add_months_overflowing(day: Column, months: Column | int) -> Column:
    """``day`` plus ``months`` calendar months, letting the day overflow.

    The day of month is carried as an offset from the first of the month, so
    2025-01-31 plus one month is 2025-03-03, not the clamped 2025-02-28 that
    ``add_months`` gives. Retention checkpoints are defined this way.
    """
    months = months if isinstance(months, Column) else F.lit(months)
    return F.date_add(F.add_months(F.trunc(day, "MM"), months), F.dayofmonth(day) - 1)


def month_label(day: Column) -> Column:
    """``yyyy-MM`` text of a date, the label of monthly cohorts."""
    return F.date_format(day, "yyyy-MM")


def month_index(day: Column, first_month: str) -> Column:
    """Whole months from the month of ``first_month`` to the month of ``day``."""
    return F.months_between(F.trunc(day, "MM"), F.trunc(F.lit(first_month).cast("date"), "MM")).cast("int")
