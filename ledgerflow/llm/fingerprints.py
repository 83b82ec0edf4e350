"""Near-duplicate documents by SimHash fingerprints, looked up with the Golay code.

The binary Golay code has 23-bit words, and every 23-bit value lies within 3 bits of
exactly one code word.  Two values that differ in at most one bit therefore share a code
word within 4 bits of both.  A fingerprint has three segments.  If two fingerprints
differ in at most two bits, one segment is equal and the next or the one before it
differs in at most one, so they meet under a key made of one exact segment
and a code word near another.  Pairs that meet are verified bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm import tables
from ledgerflow.llm.components import components

#: Widths of a fingerprint's segments, from its lowest bit on.
SEGMENTS = (22, 21, 21)
#: Generator polynomial of the binary Golay code of length 23: x^11+x^9+x^7+x^6+x^5+x+1.
GOLAY = 0b101011100011
SHINGLES_AT_ONCE = 200_000


def fingerprint(text: str | None, words: int = 3, seed: int = 42) -> int:
    """SimHash of a text's word shingles: a bit is set if over half of the hashes have it."""
    tokens = (text or "").encode("utf-8", "replace").lower().split()
    if not tokens:
        return 0
    size = np.fromiter(map(len, tokens), np.int64, len(tokens)) + 1
    ends = np.cumsum(size) - 1
    starts = ends - size + 1
    width = min(words, len(tokens))
    joined, digest = b" ".join(tokens), xxhash.xxh64_digest
    counts, total = np.zeros(64, np.int64), len(tokens) - width + 1
    for i in range(0, total, SHINGLES_AT_ONCE):
        cuts = zip(starts[i:min(i + SHINGLES_AT_ONCE, total)].tolist(), ends[i + width - 1:i + width - 1 + SHINGLES_AT_ONCE].tolist(), strict=True)
        hashes = b"".join([digest(joined[a:b], seed) for a, b in cuts])
        counts += np.unpackbits(np.frombuffer(hashes, np.uint8)).reshape(-1, 64).sum(0, dtype=np.int32)
    return int.from_bytes(np.packbits(counts * 2 > total).tobytes(), "big", signed=True)


def fingerprints(text: Column, words: int = 3, seed: int = 42) -> Column:
    """The fingerprint of every text as a signed 64-bit number; texts without words have 0."""
    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, words, seed) for t in texts], index=texts.index, dtype="int64")
    return of(text)


def _remainder(values: np.ndarray) -> np.ndarray:
    """Remainder of each 23-bit polynomial modulo the generator (its syndrome)."""
    values = values.copy()
    for bit in range(22, 10, -1):
        values ^= (values >> bit & 1) * (GOLAY << bit - 11)
    return values


@cache
def _errors() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All error patterns of up to 4 bits by syndrome, fewest bits first: patterns, starts, counts."""
    patterns = np.array([sum(1 << b for b in bits) for n in range(5) for bits in combinations(range(23), n)])
    syndromes = _remainder(patterns)
    order = np.argsort(syndromes, kind="stable")
    counts = np.bincount(syndromes, minlength=2048)
    return patterns[order], np.cumsum(counts) - counts, counts


def near_keys(prints: np.ndarray, nearest_only: bool) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers and keys of fingerprints: one exact segment with each code word near the next."""
    value, parts = prints.astype(np.int64).view(np.uint64), []
    for width in SEGMENTS:
        parts.append((value & np.uint64((1 << width) - 1)).astype(np.int64))
        value = value >> np.uint64(width)
    patterns, starts, counts = _errors()
    rows, keys = [], []
    for i, exact in enumerate(parts):
        near = parts[(i + 1) % 3]
        syndrome = _remainder(near)
        n = np.ones(len(near), np.int64) if nearest_only else counts[syndrome]
        row = np.repeat(np.arange(len(near)), n)
        nth = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
        word = (near[row] ^ patterns[starts[syndrome[row]] + nth]) >> 11
        rows.append(row)
        keys.append((i << 22 | exact[row]) << 12 | word)
    return np.concatenate(rows), np.concatenate(keys)


def _keyed(prints: DataFrame, nearest_only: bool) -> DataFrame:
    def keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            row, key = near_keys(batch["print"].to_numpy(), nearest_only)
            yield pd.DataFrame({"key": key, "print": batch["print"].to_numpy()[row], "node": batch["node"].to_numpy()[row]})
    return prints.mapInPandas(keys, "key long, print long, node long")


def near_pairs(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Pairs ``a < b`` of nodes whose distinct fingerprints differ in at most ``max_bits`` (2 or fewer) bits."""
    if not 0 <= max_bits <= 2:
        raise ValueError("the keys find differences of up to two bits")
    one = _keyed(prints, True).withColumnsRenamed({"print": "p", "node": "a"})
    many = _keyed(prints, False).withColumnsRenamed({"print": "q", "node": "b"})
    return (one.join(many, "key").where((F.col("a") < F.col("b")) & (F.bit_count(F.col("p").bitwiseXOR(F.col("q"))) <= max_bits))
            .select("a", "b"))


def near_duplicates(docs: DataFrame, words: int = 3, max_bits: int = 2) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Returns ``doc_id``, the ``fingerprint`` in hexadecimal and ``component_id``, the smallest
    id of the group.  Equal fingerprints are handled as one, so groups of
    copies of any size cost one lookup.  Null and empty texts have fingerprint zero and are
    linked like any other; repeated rows return repeatedly.  Rows without an id get no
    component unless a document with the same fingerprint has one.
    """
    prints = tables.keep(docs.select(F.col("doc_id").cast("long").alias("doc_id"), fingerprints(F.col("text"), words).alias("print")))
    distinct = tables.keep(prints.groupBy("print").agg(F.min("doc_id").alias("node")))
    groups = components(near_pairs(distinct.where("node is not null"), max_bits))
    found = distinct.join(groups, "node", "left").select("print", F.coalesce("component", "node").alias("component_id"))
    return prints.join(found, "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def corpus_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint groups of the whole documents table."""
    return near_duplicates(tables.read(spark, folder, "documents"))
