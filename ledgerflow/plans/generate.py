"""Generated bank transactions, for loading the balance jobs at any size.

Each generated record gets a user chosen from its index, a pseudo-random
amount in [-10, 90) computed from the index (so the result is the same
however the work is partitioned), and a zoneless UTC timestamp from an
injectable clock column.  The payload is the bank JSON
``{"user", "balance", "timestamp"}`` and the key is the user.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.text import utc_text
from ledgerflow.sources.dumps import RECORD_ID, read_dump

# Account holders of generated records: for indexes divisible by 6, by 2, by 3, and for the rest.
USERS = ("holder-a", "holder-b", "holder-c", "holder-d")
SEED = 42


def assign_user(i: Column, users: tuple[str, str, str, str] = USERS) -> Column:
    even, third = (i % 2) == 0, (i % 3) == 0
    return (F.when(even & third, F.lit(users[0])).when(even, F.lit(users[1]))
            .when(third, F.lit(users[2])).otherwise(F.lit(users[3])))


def uniform_float(i: Column) -> Column:
    """A float in [0, 1) from 24 bits of the index's hash."""
    bits = F.pmod(F.xxhash64(i.cast("long"), F.lit(SEED)), F.lit(1 << 24))
    return (bits.cast("float") / F.lit(float(1 << 24)).cast("float")).cast("float")


def random_amount(i: Column) -> Column:
    """``u * 100 - 10`` computed in float, then widened to double."""
    u = uniform_float(i)
    return (u * F.lit(100.0).cast("float") - F.lit(10.0).cast("float")).cast("float").cast("double")


def utc_timestamp_text(ts: Column) -> Column:
    """Zoneless ISO text of a UTC instant, to the microsecond."""
    return utc_text(ts)


def transactions(ids: DataFrame, index: str, clock: str, producer: Column, seq: Column,
                 users: tuple[str, str, str, str] = USERS) -> DataFrame:
    """One generated bank record per row of ``ids``: key, value, ts, producer and send counter."""
    i = F.col(index)
    user = assign_user(i, users)
    payload = F.to_json(F.struct(user.alias("user"), random_amount(i).alias("balance"),
                                 utc_timestamp_text(F.col(clock)).alias("timestamp")))
    return ids.select(user.alias("key"), payload.alias("value"), F.col(clock).alias("ts"),
                      producer.alias("producer_id"), seq.alias("producer_seq"))


def generate_transactions(spark: SparkSession, dump_dir: str) -> DataFrame:
    """A generated transaction for every record position of the bank log.

    The index is the record's position (partition in the high bits, offset
    in the low bits) and the clock is the record's own time, so the output
    grows with the log and is reproducible.
    """
    positions = read_dump(spark, dump_dir, "bank_records").select(*RECORD_ID, "ts").distinct()
    ids = positions.withColumn("_i", F.col("log_partition").cast("long") * F.lit(1 << 32)
                               + F.col("log_offset"))
    return transactions(ids, "_i", "ts", F.col("log_partition").cast("long"), F.col("log_offset"))
