"""Guarded arithmetic: undefined results are NULL instead of errors or NaN."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_div(a, b) -> Column:
    """a / b as double; NULL when b is NULL or 0."""
    return F.try_divide(col_(a).cast("double"), col_(b).cast("double"))


def safe_ln(x) -> Column:
    """Natural log; NULL for NULL or non-positive input."""
    x = col_(x)
    return F.when(x > 0, F.ln(x.cast("double")))


def safe_ln1p(x) -> Column:
    """ln(1 + x); NULL where 1 + x <= 0."""
    x = col_(x)
    return F.when(x > -1, F.log1p(x.cast("double")))


def nan_to_null(x) -> Column:
    """NaN becomes NULL so that aggregates skip it."""
    x = col_(x)
    return F.when(~F.isnan(x), x)


def finite_or(x, value: float = 0.0) -> Column:
    """Replace NULL, NaN and +-inf by ``value``."""
    x = col_(x).cast("double")
    bad = x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return F.when(bad, F.lit(value)).otherwise(x)
