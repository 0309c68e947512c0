"""Text and time column helpers: white-space trimming, label normalization, time parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Unicode White_Space characters: tab, line feed, vertical tab, form feed, carriage
# return, space, next line, no-break space, Ogham space mark, en quad through hair space,
# line separator, paragraph separator, narrow no-break space, medium mathematical space and
# ideographic space. Spark's plain ``trim`` only removes the ASCII space.
WHITESPACE = ("\t\n\u000b\u000c\r \u0085\u00a0\u1680"
              "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
              "\u2028\u2029\u202f\u205f\u3000")

# The collection and publish time shapes the collectors wrote: date, space or T, time,
# optional fraction of 1 to 6 digits, optional Z or +00:00. No offset means UTC.
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|\+00:00)?\z"

# Patterns end in \z (end of input): Java's $ would also accept a trailing line break.

# The one shape the old reports could read for collection times.
SECONDS_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"

# The start of a date: four digits, dash, two digits, dash, two digits.
DATE_PREFIX_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"

GRAIN_SECONDS = {"minute": 60, "hour": 3600, "day": 86400}
GRAINS = tuple(GRAIN_SECONDS)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove Unicode white space at both ends; null stays null, inner spaces stay.

    ``btrim`` with an explicit character set walks the ends of the string, which is far
    cheaper per row than a regular-expression replace.
    """
    return F.btrim(_col(c), F.lit(WHITESPACE))


def normalize_keyword(c: Column | str) -> Column:
    """Keyword label: trimmed, then lower-cased by Unicode rules (no Unicode normalization)."""
    return F.lower(strip_ws(c))


def normalize_region(c: Column | str) -> Column:
    """Region label: trimmed, then upper-cased."""
    return F.upper(strip_ws(c))


def parse_time(c: Column | str, seconds_only: bool = False) -> Column:
    """Parse stored time text into a UTC ``timestamp``; anything else gives null.

    The shape is checked with a strict pattern first (so a bare date, a bare time or
    surrounding spaces never parse), then the offset is made explicit so the result does
    not depend on the session time zone. Impossible dates such as month 13 give null.
    ``seconds_only`` accepts only ``yyyy-MM-dd HH:mm:ss``.
    """
    t = _col(c)
    pattern = SECONDS_PATTERN if seconds_only else TIMESTAMP_PATTERN
    has_offset = t.endswith("Z") | t.endswith("+00:00")
    explicit = F.when(has_offset, t).otherwise(F.concat(t, F.lit("Z")))
    return F.when(t.rlike(pattern), explicit.try_cast("timestamp"))


def snapshot_bucket(ts: Column | str, grain: str = "minute") -> Column:
    """Floor a collection time to its snapshot: the start of its UTC minute, hour or day."""
    if grain not in GRAINS:
        raise ValueError(f"grain must be one of {GRAINS}, got {grain!r}")
    size = F.lit(GRAIN_SECONDS[grain] * 1_000_000)
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(micros - F.pmod(micros, size))


def utc_date(ts: Column | str) -> Column:
    """The UTC day of an instant, whatever the session time zone."""
    return _utc_wallclock(ts).cast("date")


def _utc_wallclock(ts: Column | str) -> Column:
    """The UTC wall-clock reading of an instant, whatever the session time zone."""
    seconds = F.unix_micros(_col(ts).cast("timestamp")).cast("decimal(18, 0)") / F.lit(1_000_000)
    return F.expr("timestamp_ntz'1970-01-01 00:00:00'") + F.make_dt_interval(secs=seconds.cast("decimal(18, 6)"))


def _utc_seconds(ts: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` in UTC. Formatting would read the clock in the session's time zone, where
    some hours are missing and others come twice."""
    return F.substring(_utc_wallclock(ts).cast("string"), 1, 19)


def utc_iso_text(ts: Column | str) -> Column:
    """A UTC time as ``yyyy-MM-ddTHH:mm:ss[.ffffff]+00:00``, the fraction left out when zero."""
    micros = F.pmod(F.unix_micros(_col(ts)), F.lit(1_000_000))
    secs = F.translate(_utc_seconds(ts), " ", "T")
    frac = F.when(micros != 0, F.concat(F.lit("."), F.lpad(micros.cast("string"), 6, "0"))).otherwise(F.lit(""))
    return F.concat(secs, frac, F.lit("+00:00"))


def utc_seconds_text(ts: Column | str) -> Column:
    """A UTC time as ``yyyy-MM-dd HH:mm:ss``."""
    return _utc_seconds(ts)
