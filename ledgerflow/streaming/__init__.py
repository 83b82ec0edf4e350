"""Structured Streaming forms of the jobs.

Each ``start_*`` function builds a streaming query over a folder that a
log-to-file sink appends to, with its checkpoint under a given folder, and
returns the started query.  Outputs are exactly once: either Spark's file
sink (which records committed files in its own log) or a ``foreachBatch``
writer that overwrites one folder per batch id, so a batch replayed after a
crash rewrites the same folder with the same rows.
"""
