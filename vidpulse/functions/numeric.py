"""Numeric column helpers: exact decimal rounding, engagement rate, percent change, counters.

Everything here returns a ``Column`` built from Spark's own expressions, so it stays
inside whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vidpulse.functions.text import strip_ws

# 2**27 + 1: Veltkamp's splitting constant for IEEE doubles (53-bit mantissa).
_SPLITTER = 134217729.0

# Accepted shape for a counter written as a decimal number: optional sign, digits with an
# optional fraction, optional exponent.
DECIMAL_NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
WHOLE_NUMBER_PATTERN = r"^[+-]?[0-9]+\z"


def round_exact(x: Column | str, digits: int = 2) -> Column:
    """Round a double to ``digits`` decimals the way Python's ``round`` does.

    Python rounds the exact binary value of the double, ties to even, so 2.675 (stored as
    2.67499999...) gives 2.67. Spark's ``round``/``bround`` round the decimal text instead.
    We compute ``y = x * 10**digits`` and the exact error of that product (Dekker's
    two-product with a Veltkamp split), and only where ``y`` lands exactly on a half do we
    use the error's sign to decide; elsewhere ``rint`` (half-even) is exact.
    The trailing ``+ 0.0`` turns a negative zero into zero.
    """
    x = F.col(x) if isinstance(x, str) else x
    m = float(10**digits)
    y = x * F.lit(m)
    c = x * F.lit(_SPLITTER)
    hi = c - (c - x)
    err = (hi * F.lit(m) - y) + (x - hi) * F.lit(m)
    on_half = (y - F.floor(y)) == F.lit(0.5)
    rounded = (
        F.when(on_half & (err > 0), F.ceil(y).cast("double"))
        .when(on_half & (err < 0), F.floor(y).cast("double"))
        .otherwise(F.rint(y))
    )
    return rounded / F.lit(m) + F.lit(0.0)


def engagement_rate(views: Column | str, likes: Column | str, comments: Column | str,
                    digits: int = 3) -> Column:
    """Engagement rate in percent: ``(likes + comments) / views * 100``, 0.0 unless views > 0.

    The order of operations (divide, then multiply by 100) is kept on purpose because it
    decides the last bit of the double before rounding. The rate is not capped at 100.
    """
    v = F.col(views) if isinstance(views, str) else views
    lk = F.col(likes) if isinstance(likes, str) else likes
    cm = F.col(comments) if isinstance(comments, str) else comments
    # Only a sum beyond 64 bits is added as doubles.
    both = F.coalesce(F.try_add(lk, cm).cast("double"), lk.cast("double") + cm.cast("double"))
    raw = F.try_divide(both, v.cast("double")) * F.lit(100.0)
    return F.when(v > 0, round_exact(raw, digits)).otherwise(F.lit(0.0))


def pct_change(now: Column | str, prev: Column | str, digits: int = 2) -> Column:
    """Percent change ``(now - prev) / prev * 100`` rounded like Python's ``round``.

    A zero or missing baseline gives 0.0 rather than null; a negative baseline flips the sign.
    """
    n = (F.col(now) if isinstance(now, str) else now).cast("double")
    p = (F.col(prev) if isinstance(prev, str) else prev).cast("double")
    raw = F.try_divide(n - p, p) * F.lit(100.0)
    return F.when(F.coalesce(p, F.lit(0.0)) == 0.0, F.lit(0.0)).otherwise(
        F.coalesce(round_exact(raw, digits), F.lit(0.0)))


def parse_count(text: Column | str) -> Column:
    """Read a counter stored as text into a ``bigint``.

    The trimmed text is read as a whole number when it is one (full 64-bit range), else as a
    decimal number with optional exponent truncated toward zero; junk, empty and null read 0.
    Negatives are kept.
    """
    t = strip_ws(F.col(text) if isinstance(text, str) else text)
    whole = F.when(t.rlike(WHOLE_NUMBER_PATTERN), t.try_cast("bigint"))
    decimal = F.when(t.rlike(DECIMAL_NUMBER_PATTERN), t.try_cast("double").try_cast("bigint"))
    return F.coalesce(whole, decimal, F.lit(0).cast("bigint"))


def clean_rate(rate: Column | str) -> Column:
    """A stored rate as a double with null and NaN read as 0.0."""
    r = (F.col(rate) if isinstance(rate, str) else rate).cast("double")
    return F.coalesce(F.nanvl(r, F.lit(0.0)), F.lit(0.0))
