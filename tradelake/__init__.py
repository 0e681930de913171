"""tradelake: a Spark library that turns a stream of JSON market trades into analytics tables.

Raw broker records land in an append-only Bronze table, are parsed and cleansed into typed
Silver trades, and are rolled up into per-symbol event-time window metrics (Gold). Reports,
dead-letter routing, outlier screening, quality gates and lag metrics sit on top. Every
transformation is a DataFrame function that works on batch and streaming input alike.
"""

__version__ = "0.1.0"
