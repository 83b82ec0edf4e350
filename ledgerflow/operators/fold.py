"""A caller's ordered fold per key, for folds that are not associative.

Associative work (sums, counts, latest values) should use the bucketed
operators in :mod:`ledgerflow.operators.sequence`; they split hot keys.  A
general fold must see a key's rows one after another, so each key's rows
go to one task: the rows are hash-partitioned by key, sorted within the
partition, and streamed through the fold in Arrow batches, carrying the
state across batch boundaries.  A key's rows are never gathered at once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def ordered_fold(df: DataFrame, *, key: str, order: list[str], value: str, init: Any,
                 step: Callable[[Any, Any], Any], out: str = "state",
                 out_type: T.DataType = T.DoubleType(), partitions: int | None = None) -> DataFrame:
    """``df`` (rows with a key) plus ``out``: the fold's state after each row, in ``order``.

    The state may be a tuple if ``out_type`` is a struct.
    """
    rows = df.where(F.col(key).isNotNull())
    rows = rows.repartition(partitions, key) if partitions else rows.repartition(key)
    rows = rows.sortWithinPartitions(key, *order)
    schema = T.StructType(rows.schema.fields + [T.StructField(out, out_type, True)])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, state = None, init
        started = False
        for batch in batches:
            states = []
            for k, v in zip(batch[key].tolist(), batch[value].tolist()):
                if not started or k != current:
                    current, state, started = k, init, True
                state = step(state, v)
                states.append(state)
            yield batch.assign(**{out: states})

    return rows.mapInPandas(run, schema)
