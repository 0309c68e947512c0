"""Aggregate helpers that give the same answer whatever the partitioning or row order."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Rates are summed as decimals, which makes a mean independent of the order in which partial sums
# are merged. This type holds values from 1e-6 up to a billion, with 15 digits and more.
_SUM_TYPE = "decimal(27,18)"
_LEAST, _MOST = 1e-6, 1e9


def exact_sum(c: Column | str) -> Column:
    """Sum of a double column, added as exact decimals (null for no values).

    A plain ``sum`` of doubles depends on the order of partial sums in its last bits, which can
    flip a later rounding to two decimals. Tiny and huge values, which no decimal type can hold
    together, are added as doubles."""
    col = F.col(c) if isinstance(c, str) else c
    size = F.abs(col)
    usual = (size == 0) | ((size >= _LEAST) & (size < _MOST))
    return F.when(F.count(col) > 0, F.coalesce(F.sum(F.when(usual, col.cast("double")).try_cast(_SUM_TYPE)).cast("double"), F.lit(0.0))
                  + F.coalesce(F.sum(F.when(~usual, col.cast("double"))), F.lit(0.0)))


def exact_mean(c: Column | str) -> Column:
    """Mean of a double column over its non-null values, from ``exact_sum``. Null when there is no value."""
    col = F.col(c) if isinstance(c, str) else c
    return F.try_divide(exact_sum(col), F.count(col).cast("double"))


def count_sum(c: Column | str) -> Column:
    """Sum of a counter as a double, without overflow whatever the counters."""
    col = F.col(c) if isinstance(c, str) else c
    return F.sum(col.cast("decimal(20,0)")).cast("double")
