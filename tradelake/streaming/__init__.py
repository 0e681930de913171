"""Structured Streaming jobs of the trade layers: landing, cleansing, Gold and routing.

Each hop is its own query with its own checkpoint, linked to the next only by a table, so
hops restart independently and a restart resumes offsets, watermark and window state.
"""

from tradelake.streaming.hops import (
    StreamRun,
    drain,
    run_bounded,
    start_bronze,
    start_chain,
    start_gold,
    start_silver,
)
from tradelake.streaming.layout import Layer

__all__ = [
    "Layer",
    "StreamRun",
    "drain",
    "run_bounded",
    "start_bronze",
    "start_chain",
    "start_gold",
    "start_silver",
]
