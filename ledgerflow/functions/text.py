"""Text forms: numbers as round-trip decimal text, audit lines, colour lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _plain(x: Column, decimal_type: str) -> Column:
    text = x.try_cast(decimal_type).cast("string")
    return F.regexp_replace(F.regexp_replace(text, r"0+$", ""), r"\.$", ".0")


def double_text(x: Column) -> Column:
    """A double as plain decimal text that reads back as the same double.

    Spark's string cast gives the shortest round-trip digits, but switches to
    exponent form (``1.0E7``, ``3.6E-4``) outside [1e-3, 1e7).  There the
    value goes through an exact decimal instead: the cast from double keeps
    the same shortest digits, and trailing zeros are trimmed.  Values beyond
    either decimal's range, NaN and infinities keep the JVM form, which still
    reads back exactly.
    """
    a = F.abs(x)
    return (F.when(x.isNull(), F.lit(None).cast("string"))
            .when((a >= F.lit(1e7)) & (a < F.lit(1e25)), _plain(x, "decimal(38,12)"))
            .when((a > F.lit(0.0)) & (a < F.lit(1e-3)) & (a >= F.lit(1e-20)),
                  _plain(x, "decimal(38,37)"))
            .otherwise(x.cast("string")))


def utc_instant(moment) -> Column:
    """A zoneless Python datetime, read as UTC, as a TIMESTAMP literal.

    Built from microseconds since the epoch, so it does not depend on the
    session time zone.
    """
    import datetime as dt
    micros = (moment.replace(tzinfo=None) - dt.datetime(1970, 1, 1)) // dt.timedelta(microseconds=1)
    return F.timestamp_micros(F.lit(micros))


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a TIMESTAMP, whatever the session time zone."""
    micros = F.unix_micros(ts)
    day = F.lit(86_400_000_000)
    return F.date_from_unix_date(((micros - F.pmod(micros, day)) / day).cast("int"))


def utc_text(ts: Column, pattern: str = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS") -> Column:
    """A TIMESTAMP as zoneless text of its UTC wall-clock time."""
    return F.date_format(F.to_utc_timestamp(ts, F.current_timezone()), pattern)


def audit_line(user: Column, balance: Column) -> Column:
    """The audit message written for each decoded bank record."""
    return F.concat(F.lit("Received record for user "), user,
                    F.lit(" with balance "), double_text(balance))


def colour_fields(line: Column) -> tuple[Column, Column]:
    """``(user, colour)`` of a ``user,colour`` line, lower-cased, not trimmed.

    The colour is null when the line has no comma or an empty second field;
    fields after the second are ignored.
    """
    parts = F.split(line, ",", -1)
    user = F.lower(F.get(parts, 0))
    colour = F.lower(F.get(parts, 1))
    return user, F.when(F.size(parts) >= 2, F.nullif(colour, F.lit("")))
