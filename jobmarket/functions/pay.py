"""Salary rules: the pay point of a posting and its yearly equivalent."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Pay periods per year, used to turn a pay point into yearly pay.
PERIODS_PER_YEAR = {"YEARLY": 1, "MONTHLY": 12, "BIWEEKLY": 26, "WEEKLY": 52, "HOURLY": 2080}


def pay_point(med: Column, lo: Column, hi: Column) -> Column:
    """The median salary, or else the mid-point of min and max when both exist."""
    return F.coalesce(med, F.when(lo.isNotNull() & hi.isNotNull(), (lo + hi) / 2))


def annual_pay(point: Column, period: Column) -> Column:
    """Yearly equivalent of a positive pay point; NULL for other periods or pay <= 0."""
    factor = None
    for name, n in PERIODS_PER_YEAR.items():
        factor = F.when(period == name, F.lit(n)) if factor is None else factor.when(period == name, F.lit(n))
    return F.when(point > 0, point * factor)
