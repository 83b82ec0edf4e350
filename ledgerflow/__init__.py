"""ledgerflow: keyed record-log analytics on Spark.

Batch and Structured Streaming jobs over dumps of keyed record logs (a
partition, an offset, a record time, a key and a text payload per record):
decode and validate JSON payloads, collapse changelogs to their latest
state, enrich orders through as-of and broadcast lookups, match orders to
payments inside a time window, and keep running balances and per-colour
user counts that survive updates and restarts.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming", "session"]
