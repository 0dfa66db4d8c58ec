"""Column expressions shared by the jobs (unit conversion, casts, bands, slugs)."""

from pitwall.functions.columns import (
    digits_to_int,
    event_slug,
    finishing_band,
    nan_to_null,
    ns_to_ms,
    to_int,
)

__all__ = ["digits_to_int", "event_slug", "finishing_band", "nan_to_null", "ns_to_ms", "to_int"]
