"""Reference SQL fragments (DuckDB dialect) shared by the jobs' reference queries.

Each fragment is an expression over a ``value`` text column; CASE guards
keep the JSON functions away from text that is not JSON.
"""

# Text holding exactly one JSON object.
OBJECT = "(CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END)"


def jtype(path: str) -> str:
    return f"(CASE WHEN {OBJECT} THEN json_type(value, '{path}') END)"


def is_string(path: str) -> str:
    return f"coalesce({jtype(path)} = 'VARCHAR', false)"


def is_number(path: str) -> str:
    return f"coalesce({jtype(path)} IN ('DOUBLE', 'BIGINT', 'UBIGINT'), false)"


def number(path: str) -> str:
    return f"(CASE WHEN {is_number(path)} THEN CAST(json_extract(value, '{path}') AS DOUBLE) END)"


def string(path: str) -> str:
    return f"(CASE WHEN {is_string(path)} THEN json_extract_string(value, '{path}') END)"


# Zoneless ISO date-time text cut to microseconds, or null.
_TS_TEXT = string("$.timestamp")
LOCAL_TS = (f"(CASE WHEN regexp_full_match({_TS_TEXT}, "
            r"'\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?') "
            f"THEN try_cast(regexp_replace({_TS_TEXT}, '(\\.\\d{{6}})\\d+$', '\\1') AS TIMESTAMP) END)")

BANK_OK = f"({is_string('$.user')} AND {is_number('$.balance')} AND {LOCAL_TS} IS NOT NULL)"

def to_double(decimal_expr: str) -> str:
    """A decimal as the nearest double (through text, which rounds once)."""
    return f"CAST(CAST({decimal_expr} AS VARCHAR) AS DOUBLE)"


def exact(expr: str) -> str:
    """A double as an exact decimal of its shortest digits."""
    return f"CAST(CAST({expr} AS VARCHAR) AS DECIMAL(38,18))"


def exact_sum(expr: str) -> str:
    """Exact sum of a double expression, turned back into a double."""
    return to_double(f"coalesce(sum({exact(expr)}), 0)")


def distinct_records(log: str) -> str:
    """One row per log position of ``log``."""
    return f"(SELECT DISTINCT ON (log_partition, log_offset) * FROM {log})"
