"""Jobs over folders of record-log dumps.

Every job takes a session and the folder holding the dumps
(``<folder>/<log>.parquet``) and returns a DataFrame; jobs that store
results write them under the session's shared folder first and return what
was stored.  Modules also hold reference SQL (DuckDB dialect, one view per
log named after it) that states what a job returns, for tests.
"""
