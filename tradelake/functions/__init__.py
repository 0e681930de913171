"""Column expressions shared by the operators: payload parsing, time arithmetic, statistics."""

from tradelake.functions.payload import event_time, parse_payload, payload_keys, payload_text
from tradelake.functions.stats import canonical_symbol, is_finite, weighted_mean
from tradelake.functions.timecalc import seconds_between, utc_date

__all__ = [
    "canonical_symbol",
    "event_time",
    "is_finite",
    "parse_payload",
    "payload_keys",
    "payload_text",
    "seconds_between",
    "utc_date",
    "weighted_mean",
]
