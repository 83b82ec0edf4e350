"""How quality filters overlap: what each removes alone, after the others, and in every order."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm import tables

#: Bytes of text after which a shard of the document-term matrix is closed.
SHARD_BYTES = 4 << 20
#: Word numbers kept for words that don't get their hash as number.
RESERVED = 1 << 20


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count the words of every document; a shard numbers its own distinct words first."""
    def shard(rows: pa.Array, known: dict[bytes, int], starts: list[int], places: list[int], counts: list[int]) -> pa.RecordBatch:
        def one(values: pa.Array) -> pa.Array:
            return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)
        return pa.RecordBatch.from_arrays(
            [one(rows), one(pa.array(list(known), pa.binary())), *(one(pa.array(x, pa.int32())) for x in (starts, places, counts))],
            ["rows", "words", "starts", "places", "counts"])

    for batch in batches:
        rows, first, size = batch.column("row"), 0, 0
        known: dict[bytes, int] = {}
        starts, places, counts = [0], [], []
        for i, text in enumerate(batch.column("text")):
            # Splitting bytes parts words at the six ASCII blanks only.
            found = Counter(text.as_py().split())
            places += [known.setdefault(word, len(known)) for word in found]
            counts += found.values()
            starts.append(len(places))
            size += len(text.as_buffer())
            if size >= SHARD_BYTES or i + 1 == len(rows):
                yield shard(rows.slice(first, i + 1 - first), known, starts, places, counts)
                first, size, known, starts, places, counts = i + 1, 0, {}, [0], [], []


def term_matrix(documents: DataFrame) -> DataFrame:
    """The sparse matrix of how often each word occurs in each document, in compressed rows.

    ``documents`` has ``text`` (null: empty) and any other columns.  Words are parted by ASCII blanks; case counts.
    Every row of the result is a shard with the arrays ``rows`` (the other columns of its documents), ``starts`` (where each
    document's entries begin, and their end), ``columns`` (numbers of words) and ``counts``.  A word has the
    same number in all shards.  Numbers are unique, not gapless.

    Each shard first lists its own words, so a frequent word is shuffled once for each shard, never once for each occurrence.
    """
    rest = F.struct(*[F.col(c) for c in documents.columns if c != "text"])
    given = documents.select(rest.alias("row"), F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text"))
    row_type = given.schema["row"].dataType.simpleString()
    shards = tables.store(given.mapInArrow(_shards, f"rows array<{row_type}>, words array<binary>, starts array<int>, places array<int>, counts array<int>"),
                          "term-shards")
    number = word_numbers(shards.select(F.explode("words").alias("word")))
    return shards.select("rows", "starts", F.transform("places", lambda p: number(F.get("words", p))).alias("columns"), "counts")


def word_hash(word: Column) -> Column:
    return F.xxhash64(word)


def word_numbers(words: DataFrame) -> Callable[[Column], Column]:
    """A dictionary for all of ``words`` (binary, repeats allowed): an expression that gives every word a number of its own.

    Joining words to a stored dictionary would shuffle them all twice more.  So a word's number is its 64-bit hash, after a
    search through all words for those that share one.  These few, and any whose hash is a reserved number, are listed and
    numbered from 0.
    """
    hashes = words.select(word_hash(F.col("word")).alias("hash"), F.hash("word").alias("other"))
    unfit = (hashes.groupBy("hash").agg(F.min("other").alias("low"), F.max("other").alias("high"))
             .where((F.col("low") < F.col("high")) | F.col("hash").between(0, RESERVED - 1)).select("hash").collect())
    if not unfit:
        return word_hash
    apart = words.where(word_hash(F.col("word")).isin([r["hash"] for r in unfit])).distinct().orderBy("word").collect()
    listed = F.array(*[F.lit(bytes(r["word"])) for r in apart])
    return lambda word: F.coalesce(F.nullif(F.array_position(listed, word), F.lit(0)) - 1, word_hash(word))


def _totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(batch.num_rows):
            rows, starts, counts = (batch.column(c)[i].values for c in ("rows", "starts", "counts"))
            starts, before = starts.to_numpy().astype(np.int64), np.concatenate([[0], np.cumsum(counts.to_numpy(), dtype=np.int64)])
            yield pa.RecordBatch.from_arrays([rows, pa.array(np.diff(before[starts])), pa.array(np.diff(starts))],
                                             ["row", "n_words", "n_distinct"])


def row_totals(matrix: DataFrame) -> DataFrame:
    """For every document of a term matrix: its other columns, the sum of its row and how many entries that has."""
    row_type = matrix.schema["rows"].dataType.elementType.simpleString()
    return (matrix.select("rows", "starts", "counts").mapInArrow(_totals, f"row {row_type}, n_words long, n_distinct long")
            .select("row.*", "n_words", "n_distinct"))


def interactions(failures: DataFrame, filters: str) -> DataFrame:
    """What every filter removes at every place of every order of the filters.

    ``failures`` counts documents: ``part``, ``mask`` (bit i is set where filter i fails), ``documents``, ``good`` and ``toxic``.
    Returns for each part, order (text of all filters, applied left to right) and step the documents ``kept`` after it,
    ``removed`` by its filter, ``redundant`` (failing it, but removed earlier), ``unique_fails`` (failing nothing else), ``good_lost``
    and ``toxic_lost`` among those removed, and ``shapley``: what the filter removes, summed over all orders.
    """
    effects = []
    for order in permutations(filters):
        before = 0
        for step, name in enumerate(order, 1):
            own = 1 << filters.index(name)
            for mask in range(1 << len(filters)):
                fails, open_ = bool(mask & own), not mask & before
                # Each of a document's failing filters comes first in an equal share of the orders.
                share = factorial(len(filters)) // mask.bit_count() if fails else 0
                effects.append((mask, "".join(order), step, int(open_ and not fails), int(open_ and fails),
                                int(fails and not open_), int(mask == own), share))
            before |= own
    names = ["kept", "removed", "redundant", "unique_fails", "shapley"]
    table = failures.sparkSession.createDataFrame(
        effects, "mask int, filter_order string, step int, " + ", ".join(f"{n} long" for n in names))
    hit = failures.join(F.broadcast(table), "mask")
    return hit.groupBy("part", "filter_order", "step").agg(
        *[F.sum(F.col("documents") * F.col(n)).alias(n) for n in names[:4]],
        F.sum(F.col("good") * F.col("removed")).alias("good_lost"), F.sum(F.col("toxic") * F.col("removed")).alias("toxic_lost"),
        F.sum(F.col("documents") * F.col("shapley")).alias("shapley"))


def failed_filters(documents: DataFrame) -> DataFrame:
    """The filters that each document fails, as ``mask`` beside ``doc_id`` and ``part``.

    Bits from the lowest: under 50 words; under 65 % of the words distinct; over 5 % of the characters are capital letters; one of
    ``#$%&*|`` occurs; the text is that of a smaller ``doc_id`` too.  Null texts are empty.  Rows
    without an id are never copies, nor are rows that repeat one id.
    """
    text = F.coalesce("text", F.lit(""))
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    given = documents.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), "text", F.unhex(F.sha2(text, 256)).alias("digest"),
                             (100 * capitals > 5 * F.length(text)).alias("c"), text.rlike("[#$%&*|]").alias("d"))
    rows = tables.store(row_totals(term_matrix(given)), "filter-rows")
    # Documents meet the first of their text by id: copies are many, an id is not.
    first = rows.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).where("doc_id is not null").withColumn("is_first", F.lit(True))
    rows = rows.join(first, ["digest", "doc_id"], "left")
    fails = [F.col("n_words") < 50, 100 * F.col("n_distinct") < 65 * F.col("n_words"), F.col("c"), F.col("d"),
             F.col("doc_id").isNotNull() & F.col("is_first").isNull()]
    mask = sum((f.cast("int") * (1 << i) for i, f in enumerate(fails)), F.lit(0))
    return rows.select("doc_id", "part", mask.alias("mask"))


def audit(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """:func:`interactions` of the five filters of :func:`failed_filters` for every ``source`` of the documents.

    ``labels`` has ``doc_id``, ``quality`` and ``toxic``; of repeated ids the largest values count.  No documents, no rows.
    """
    marks = labels.where("doc_id is not null").groupBy("doc_id").agg(F.max("quality").alias("good"), F.max("toxic").alias("toxic"))
    failures = (failed_filters(documents).join(marks, "doc_id", "left").groupBy("part", "mask")
                .agg(F.count("*").alias("documents"), F.count_if(F.col("good") == 1).alias("good"), F.count_if(F.col("toxic") == 1).alias("toxic")))
    return interactions(failures, "ABCDE")


def corpus_filter_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Audit of the five filters over the whole documents table."""
    return audit(tables.read(spark, folder, "documents"), tables.read(spark, folder, "labels"))
