"""Keyed-log operators built from DataFrame primitives.

Changelog snapshots, as-of lookups, interval joins, running totals and
retraction deltas.  Order-sensitive operators that would otherwise put all
of one key's rows into one task split each key into ordered buckets and
carry a small summary from bucket to bucket, so a hot key spreads over many
tasks.
"""
