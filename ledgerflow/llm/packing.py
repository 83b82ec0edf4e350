"""Packing of tokenised documents into training sequences of a fixed length.

Every partition packs its documents as they come and keeps only a fixed number
of open windows.  A document goes where the least room stays free; when no window has
room, the fullest one is topped up with the document's first tokens and leaves.
At the end a partition fills its open windows from one another, so that at most one
stays unfilled; these leftovers are merged in a second, much smaller step.
"""

from __future__ import annotations

import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm import tables
from ledgerflow.llm.byte_pairs import PIECES, Encoder, Vocabulary, load

#: Leftover windows that one task merges.
MERGED_TOGETHER = 1024
PIECE = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
_TYPES = pa.schema([("doc_id", pa.int64()), *((c, pa.int64()) for c in ("start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")),
                    ("ids", pa.binary())])


class Packer:
    """Open windows of one task; a piece is (doc_id, start, ids as 32-bit numbers, doc_tokens)."""

    def __init__(self, size: int, windows: int, shortest: int, first_id: int):
        self.size, self.windows, self.shortest, self.next_id = size, windows, shortest, first_id
        self.open: list[list] = []
        self.free: list[int] = []

    def add(self, doc: int | None, start: int, ids: memoryview, total: int) -> Iterator[list]:
        """Place a piece; yields the windows that leave."""
        while left := len(ids) // 4:
            room = min((f for f in self.free if f >= left), default=0) if left < self.size else 0
            if room:
                self._put(self.free.index(room), doc, start, ids, total)
                return
            if left >= self.size:
                take, window = self.size, [(doc, start, ids[:4 * self.size], total)]
                yield window
            elif len(self.open) < self.windows:
                self.open.append([])
                self.free.append(self.size)
                self._put(len(self.open) - 1, doc, start, ids, total)
                return
            else:
                fullest = min(range(len(self.free)), key=self.free.__getitem__)
                take = self.free[fullest] if self.free[fullest] >= self.shortest else 0
                if take:
                    self._put(fullest, doc, start, ids[:4 * take], total)
                self.free.pop(fullest)
                yield self.open.pop(fullest)
            start, ids = start + take, ids[4 * take:]

    def _put(self, window: int, *piece) -> None:
        self.open[window].append(piece)
        self.free[window] -= len(piece[2]) // 4

    def close(self) -> tuple[list[list], list | None]:
        """Fill the open windows from the emptiest ones: full windows, and one unfilled."""
        order = sorted(range(len(self.open)), key=self.free.__getitem__)
        pieces = [piece for w in order for piece in self.open[w]]
        self.open, self.free, self.windows, self.shortest = [], [], 1, 1
        full = [w for piece in pieces for w in self.add(*piece)]
        return full, self.open[0] if self.open else None

    def rows(self, window: list) -> list[tuple]:
        """A finished window's pieces as result rows, under a new sequence id."""
        out, offset = [], 0
        for doc, start, ids, total in window:
            out.append((doc, start, len(ids) // 4, zlib.crc32(ids), total, self.next_id, offset, None))
            offset += len(ids) // 4
        self.next_id += 1
        return out


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [[]] * len(_TYPES)
    return pa.RecordBatch.from_arrays([pa.array(c, t.type) for c, t in zip(columns, _TYPES, strict=True)], schema=_TYPES)


def _pieces_encoder(vocabulary: Vocabulary):
    """Ids of single pieces by a compiled library with the same vocabulary."""
    known = tiktoken.Encoding("pieces", pat_str=PIECES, special_tokens={}, mergeable_ranks={
        t: i for i, t in enumerate(vocabulary.text) if t and i not in vocabulary.special.values()})
    return lambda pieces: [array("I", known.encode_ordinary(p.decode())).tobytes() for p in pieces]


def pack(docs: DataFrame, vocabulary, size: int = 2048, windows: int = 64, shortest: int = 16,
         end_id: int = 1, doc_id: Column | None = None) -> DataFrame:
    """Pack every text of ``docs`` (null: empty), each closed by ``end_id``, into windows of ``size`` ids.

    Returns one row per piece: where it starts in its document, its length and
    checksum, and its window and place there.  Each token lies in exactly one
    piece.  ``shortest`` is the least room for which a document is cut; windows with
    less are padded.  Repeated rows are packed as often as they occur; an empty table gives no rows.
    """
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        packer = Packer(size, windows, shortest, part << 40)
        encoder = Encoder(vocabulary.value, encode=_pieces_encoder(vocabulary.value))
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            rows = []
            for doc, chunks in zip(batch["doc_id"].to_pylist(), encoder(batch["text"].to_pylist()), strict=True):
                ids = memoryview(b"".join([*chunks, end]))
                for window in packer.add(doc, 0, ids, len(ids) // 4):
                    rows += packer.rows(window)
            yield _batch(rows)
        full, rest = packer.close()
        yield _batch([row for window in full for row in packer.rows(window)]
                     + [(doc, start, len(ids) // 4, None, total, part, None, bytes(ids)) for doc, start, ids, total in rest or ()])

    def merge(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = Packer(size, 1, 1, 1 << 62 | key[0].as_py() << 20)
        for batch in batches:
            rows = []
            for r in batch.to_pylist():
                for window in packer.add(r["doc_id"], r["start"], memoryview(r["ids"]), r["doc_tokens"]):
                    rows += packer.rows(window)
            yield _batch(rows)
        yield _batch([row for window in packer.open for row in packer.rows(window)])

    schema = PIECE + ", ids binary"
    placed = tables.store(docs.select((F.col("doc_id") if doc_id is None else doc_id).cast("long").alias("doc_id"), "text")
                          .mapInArrow(place, schema), "packed")
    leftovers = (placed.where("ids is not null").groupBy(F.floor(F.col("sequence_id") / MERGED_TOGETHER).alias("part"))
                 .applyInArrow(merge, schema))
    return placed.where("ids is null").unionByName(leftovers).drop("ids")


def packed_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """The whole documents table packed into sequences of at most 2048 tokens."""
    return pack(tables.read(spark, folder, "documents"), load(spark))
