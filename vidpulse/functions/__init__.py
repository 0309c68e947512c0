"""Column helpers shared by the operators: rounding, rates, counters, labels and times."""

from vidpulse.functions.numeric import (clean_rate, engagement_rate, parse_count, pct_change,
                                        round_exact)
from vidpulse.functions.text import (normalize_keyword, normalize_region, parse_time,
                                     snapshot_bucket, strip_ws, utc_iso_text, utc_seconds_text)

__all__ = [
    "clean_rate", "engagement_rate", "parse_count", "pct_change", "round_exact",
    "normalize_keyword", "normalize_region", "parse_time", "snapshot_bucket", "strip_ws",
    "utc_iso_text", "utc_seconds_text",
]
