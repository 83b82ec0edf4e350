"""Strict JSON payload decoding and encoding as Spark column expressions.

Payloads are parsed once into a VARIANT and every required field is checked
for its JSON type, so a number sent as a string, a string sent as a number,
JSON null, a missing field or malformed text all fail instead of being
coerced.  A payload that fails anywhere decodes to nulls for all of its
fields.  Everything stays inside the JVM and whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

_INTEGER_TYPES = ["TINYINT", "SMALLINT", "INT", "BIGINT"]
_FLOAT_TYPES = ["FLOAT", "DOUBLE"]

# ISO-8601 local date-time without a zone: seconds and a 1-9 digit fraction
# are optional.
LOCAL_DATE_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?\z"


def _sealed(value: Column) -> Column:
    """The payload parsed as the first element of an array that its own hash closes.

    The parser stops after the first complete value and ignores the rest.  Only if
    the payload is exactly one value does its hash follow as the second element.
    """
    return F.try_parse_json(F.concat(F.lit("["), value, F.lit(","), F.xxhash64(value).cast("string"), F.lit("]")))


def _payload(sealed: Column, value: Column) -> Column:
    whole = F.try_variant_get(sealed, "$[1]", "bigint") == F.xxhash64(value)
    return F.when(whole, F.variant_get(sealed, "$[0]", "variant"))


def accept_repeated_fields(spark: SparkSession) -> None:
    """Let the parser accept objects that repeat a field name; the last one counts."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def json_object(value: Column | str) -> Column:
    """The payload as a VARIANT when its whole text is one JSON object, else null."""
    value = F.col(value) if isinstance(value, str) else value
    first = _payload(_sealed(value), value)
    return F.when(F.schema_of_variant(first).startswith("OBJECT<"), first)


def json_type(v: Column, path: str) -> Column:
    """Spark's name for the JSON type at ``path`` (STRING, BIGINT, DOUBLE, ...)."""
    return F.schema_of_variant(F.variant_get(v, path, "variant"))


def is_json_string(v: Column, path: str) -> Column:
    return F.coalesce(json_type(v, path) == "STRING", F.lit(False))


def is_json_number(v: Column, path: str) -> Column:
    t = json_type(v, path)
    return F.coalesce(t.isin(*_INTEGER_TYPES, *_FLOAT_TYPES) | t.startswith("DECIMAL("),
                      F.lit(False))


def local_date_time(text: Column) -> Column:
    """Zoneless ISO date-time text as TIMESTAMP_NTZ, truncated to microseconds.

    Null when the text is not of that form or names no real instant
    (a 30th of February, hour 25, a zone suffix).
    """
    micros = F.regexp_replace(text, r"(\.\d{6})\d+$", "$1")
    return F.when(text.rlike(LOCAL_DATE_TIME_PATTERN), micros.try_cast("timestamp_ntz"))


def encode_compact(*cols: Column) -> Column:
    """Compact JSON of the given (aliased) columns, fields in the given order."""
    return F.to_json(F.struct(*cols), {"ignoreNullFields": "false"})


# ---------------------------------------------------------------- DataFrame forms
#
# Spark does not share work across the branches of a conditional, so one
# expression per payload would parse the text several times.  These forms
# project the parse once, then each field's JSON type and value once, in
# projections that the optimizer keeps apart because their results are used
# more than once.

BANK_FIELDS = [("user", "$.user", "string"), ("balance", "$.balance", "number"),
               ("event_time", "$.timestamp", "local_date_time")]
ORDER_FIELDS = [("order_id", "$.orderId", "string"), ("user_id", "$.userId", "string"),
                ("products", "$.products", "string_array"), ("amount", "$.amount", "number")]
PAYMENT_FIELDS = [("order_id", "$.orderId", "string"), ("status", "$.status", "string")]
DISCOUNT_FIELDS = [("profile", "$.profile", "string"), ("amount", "$.amount", "number")]

_KIND_TYPES = {"string": "string", "number": "double", "string_array": "array<string>",
               "local_date_time": "string"}


def with_json_object(df, value: str = "value", out: str = "_json"):
    """``df`` plus ``out``: the payload as a VARIANT when its whole text is one JSON value."""
    sealed = f"{out}_sealed"
    accept_repeated_fields(df.sparkSession)
    df = df.withColumn(sealed, _sealed(F.col(value)))
    return df.withColumn(out, _payload(F.col(sealed), F.col(value))).drop(sealed)


def _kind_ok(kind: str, t: Column, x: Column) -> Column:
    if kind == "string":
        ok = t == "STRING"
    elif kind == "number":
        ok = t.isin(*_INTEGER_TYPES, *_FLOAT_TYPES) | t.startswith("DECIMAL(")
    elif kind == "string_array":
        ok = (((t == "ARRAY<STRING>") & ~F.exists(x, lambda e: e.isNull()))
              | ((t == "ARRAY<VOID>") & (F.size(x) == 0)))
    elif kind == "local_date_time":
        ok = (t == "STRING") & x.isNotNull()
    else:
        raise ValueError(kind)
    return F.coalesce(ok, F.lit(False))


def with_decoded(df, fields, value: str = "value", out: str = "_d", ok: str | None = None):
    """``df`` plus a struct column ``out`` decoded from the JSON payload in ``value``.

    ``fields`` lists ``(name, path, kind)`` with kind ``string``, ``number``,
    ``string_array`` or ``local_date_time``.  ``out`` is null unless the
    payload is one JSON object in which every field has its JSON type.
    ``ok`` optionally names a boolean column telling whether it decoded.
    """
    keep = list(df.columns)
    j = f"{out}_json"
    df = with_json_object(df, value, j)
    typed = []
    for name, path, kind in fields:
        tcol, xcol = f"{out}_t_{name}", f"{out}_x_{name}"
        x = F.try_variant_get(F.col(j), path, _KIND_TYPES[kind])
        if kind == "local_date_time":
            x = local_date_time(x)
        typed += [F.schema_of_variant(F.variant_get(F.col(j), path, "variant")).alias(tcol),
                  x.alias(xcol)]
    df = df.select(*keep, *typed)
    checks = [_kind_ok(kind, F.col(f"{out}_t_{name}"), F.col(f"{out}_x_{name}"))
              for name, _, kind in fields]
    all_ok = checks[0]
    for c in checks[1:]:
        all_ok = all_ok & c
    record = F.struct(*[F.col(f"{out}_x_{name}").cast(_KIND_TYPES[kind] if kind != "local_date_time"
                                                       else "timestamp_ntz").alias(name)
                        for name, _, kind in fields])
    cols = [*keep, F.when(all_ok, record).alias(out)]
    if ok:
        cols.append(all_ok.alias(ok))
    return df.select(*cols)


def with_number(df, field: str, value: str = "value", out: str = "balance"):
    """``df`` plus ``out``: one numeric field of a JSON object payload, or null."""
    keep = list(df.columns)
    j = f"{out}_json"
    df = with_json_object(df, value, j)
    path = f"$.{field}"
    df = df.select(*keep, F.schema_of_variant(F.variant_get(F.col(j), path, "variant")).alias("_t"),
                   F.try_variant_get(F.col(j), path, "double").alias("_x"))
    return df.select(*keep, F.when(_kind_ok("number", F.col("_t"), F.col("_x")), F.col("_x")).alias(out))
