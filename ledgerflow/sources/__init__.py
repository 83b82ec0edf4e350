"""Reading record-log dumps (batch and streaming) and writing keyed outputs."""

from ledgerflow.sources.dumps import (
    DUMP_SCHEMAS,
    RECORD_ID,
    distinct_records,
    dump_path,
    dump_schema,
    read_dump,
    read_dump_stream,
    stream_scan,
)

__all__ = ["DUMP_SCHEMAS", "RECORD_ID", "distinct_records", "dump_path", "dump_schema",
           "read_dump", "read_dump_stream", "stream_scan"]
