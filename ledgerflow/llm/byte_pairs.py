"""Byte-pair encoding by dynamic programming over prefixes.

A merge-based encoding has a useful property: the last token of every prefix of
a piece is unique, and a token can follow another exactly when no merge would
have crossed the border between them.  So one pass over a piece stores, for each
prefix, its only possible last token, and following these back-pointers from the
end gives the ids that the merge procedure gives.  The pass runs in numpy over
many distinct pieces at once.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm import tables

SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: How byte-level vocabularies of this family cut text into pieces before merging.
PIECES = (rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+"
          rf"|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
NEVER = np.int64(1 << 40)
#: Pieces longer than this are encoded one at a time.
LONG_PIECE = 256
#: A Python worker remembers at most twice so many text chunks; those not met again go first.
CACHE_SIZE = 300_000
DOCS_AT_ONCE = 400


def _byte_letters() -> dict[str, int]:
    """The letters that stand for bytes in the vocabulary file: printable ones for themselves."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


class Lookup:
    """Integer map for whole arrays: a key lies in the slot of its hash or in one of the next."""

    def __init__(self, keys: np.ndarray, values: np.ndarray, missing: int):
        self.bits, self.missing = int(len(keys) * 3 + 8).bit_length(), missing
        self.keys, self.values = np.full(1 << self.bits, -1, np.int64), np.full(1 << self.bits, missing, np.int64)
        at = self._slot(keys)
        while len(keys):
            _, first = np.unique(at, return_index=True)
            put = first[self.keys[at[first]] < 0]
            self.keys[at[put]], self.values[at[put]] = keys[put], values[put]
            rest = np.ones(len(keys), bool)
            rest[put] = False
            keys, values, at = keys[rest], values[rest], at[rest]
            at = np.where(self.keys[at] >= 0, (at + 1) & ((1 << self.bits) - 1), at)

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)).astype(np.int64)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        at = self._slot(keys)
        here, out = self.keys[at], self.values[at]
        rows = np.flatnonzero((here != keys) & (here >= 0))
        while len(rows):
            at[rows] = (at[rows] + 1) & ((1 << self.bits) - 1)
            here, out[rows] = self.keys[at[rows]], self.values[at[rows]]
            rows = rows[(here != keys[rows]) & (here >= 0)]
        return out


class Vocabulary:
    """Tables of a byte-level vocabulary, built once and sent to the workers (a few MB)."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        letters, ids = _byte_letters(), content["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in content["added_tokens"]}
        size = max([*ids.values(), *self.special.values()]) + 1
        self.text = [b""] * size
        for token, i in ids.items():
            if token not in self.special:
                self.text[i] = bytes(letters[c] for c in token)
        for token, i in self.special.items():
            self.text[i] = token.encode()
        self.length = np.array([len(t) for t in self.text], np.int32)
        self.left, self.right = np.arange(size), np.arange(size)
        self.born = np.full(size, -1, np.int64)
        pairs = []
        for rank, merge in enumerate(content["model"]["merges"]):
            a, b = merge.split(" ") if isinstance(merge, str) else merge
            a, b, whole = ids[a], ids[b], ids[a + b]
            self.left[whole], self.right[whole], self.born[whole] = a, b, rank
            pairs.append((a * size + b, rank))
        self.size = size
        self.merges = Lookup(*np.array(pairs, np.int64).reshape(-1, 2).T, NEVER)
        self._build_suffixes(self._whole())

    def _whole(self) -> np.ndarray:
        """Tokens that the merges really make from their own bytes."""
        merged = np.flatnonzero(self.born >= 0)
        fine = np.ones(self.size, bool)
        fine[merged] = self.follows(self.left[merged], self.right[merged], self.born[merged])
        for token in merged[np.argsort(self.born[merged])]:
            fine[token] &= fine[self.left[token]] and fine[self.right[token]]
        fine[list(self.special.values())] = False
        return fine

    def _build_suffixes(self, usable: np.ndarray) -> None:
        """Automaton over reversed tokens: reading a text backwards finds every token ending there."""
        nodes, found = {}, [-1]
        for token in np.flatnonzero(usable & (self.length > 0)):
            node = 0
            for byte in reversed(self.text[token]):
                key = node << 8 | byte
                if key not in nodes:
                    nodes[key] = len(found)
                    found.append(-1)
                node = nodes[key]
            found[node] = int(token)
        self.found = np.array(found, np.int32)
        self.nodes = Lookup(np.fromiter(nodes.keys(), np.int64, len(nodes)), np.fromiter(nodes.values(), np.int64, len(nodes)), 0)

    def follows(self, a: np.ndarray, b: np.ndarray, until: np.ndarray | None = None) -> np.ndarray:
        """Whether token ``b`` can stand after ``a``: no merge crosses their border.

        Walks back in time from the finished tokens.  At every moment one part
        of ``a`` and one of ``b`` touch; a merge of the two spoils the pair if
        its rank comes before the merges that took either part away (of equal
        merges the left one goes first).  ``until`` looks only at merges before that rank.
        """
        fits, rows = np.ones(len(a), bool), np.arange(len(a))
        a, b = a.astype(np.int64), b.astype(np.int64)
        gone_a = np.full(len(a), NEVER) if until is None else until.astype(np.int64)
        gone_b = gone_a - (until is not None)
        while len(rows):
            rank = self.merges(a * self.size + b)
            spoilt = (rank < gone_a) & (rank <= gone_b)
            fits[rows[spoilt]] = False
            born_a, born_b = self.born[a], self.born[b]
            go = ~spoilt & ((born_a >= 0) | (born_b >= 0))
            first = born_a > born_b
            gone_a, gone_b = np.where(first, born_a, gone_a)[go], np.where(first, gone_b, born_b)[go]
            a, b, rows = np.where(first, self.right[a], a)[go], np.where(first, b, self.left[b])[go], rows[go]
        return fits

    def encode(self, pieces: list[bytes]) -> list[bytes]:
        """Ids of every piece as little-endian 32-bit numbers."""
        out: list[bytes] = [b""] * len(pieces)
        sizes = np.array([len(p) for p in pieces])
        order = np.argsort(sizes, kind="stable")
        order = order[sizes[order] > 0]
        long = order[sizes[order] > LONG_PIECE]
        for i in long:
            out[i] = self._encode_long(pieces[i])
        order = order[:len(order) - len(long)]
        for start in range(0, len(order), 20_000):
            part = order[start:start + 20_000]
            for i, ids in zip(part, self._encode_many([pieces[i] for i in part], sizes[part]), strict=True):
                out[i] = ids
        return out

    def _encode_many(self, pieces: list[bytes], sizes: np.ndarray) -> list[bytes]:
        """``pieces`` come sorted by length."""
        n, longest = len(pieces), int(sizes[-1])
        flat = np.frombuffer(b"".join(pieces), np.uint8)
        begin = np.concatenate([[0], np.cumsum(sizes)[:-1]])
        last = np.full((longest + 1, n), -1, np.int32)
        for end in range(1, longest + 1):
            live = np.arange(np.searchsorted(sizes, end), n)
            rows, node, ends = live, np.zeros(len(live), np.int64), []
            for back in range(1, end + 1):
                node = self.nodes(node << 8 | flat[begin[rows] + end - back])
                rows, node = rows[node > 0], node[node > 0]
                if not len(rows):
                    break
                hit = self.found[node] >= 0
                ends.append((back, rows[hit], self.found[node[hit]]))
            for back, rows, token in reversed(ends):
                open_ = last[end, rows] < 0
                rows, token = rows[open_], token[open_]
                if back < end:
                    before = last[end - back, rows]
                    fits = before >= 0
                    fits[fits] = self.follows(before[fits], token[fits])
                    rows, token = rows[fits], token[fits]
                last[end, rows] = token
        at, rows, steps = sizes.copy(), np.arange(n), []
        while len(rows):
            token = last[at[rows], rows]
            at[rows] -= self.length[token]
            steps.append((rows, at[rows], token))
            rows = rows[at[rows] > 0]
        rows, starts, tokens = (np.concatenate(x) for x in zip(*steps, strict=True))
        order = np.lexsort((starts, rows))
        data, cuts = tokens[order].astype("<u4").tobytes(), np.cumsum(np.bincount(rows, minlength=n)) * 4
        return [data[a:b] for a, b in zip([0, *cuts[:-1].tolist()], cuts.tolist(), strict=True)]

    def _encode_long(self, piece: bytes) -> bytes:
        """The same pass for one long piece, with remembered pair tests."""
        if not hasattr(self, "tokens"):
            self.tokens = {self.text[t]: int(t) for t in self.found[self.found >= 0]}
            self.lengths, self.fits = sorted({len(t) for t in self.tokens}, reverse=True), {}
        last = [-1] * (len(piece) + 1)
        for end in range(1, len(piece) + 1):
            for size in self.lengths:
                token = self.tokens.get(piece[end - size:end]) if size <= end else None
                if token is None:
                    continue
                pair = (last[end - size], token)
                if size < end and pair not in self.fits:
                    self.fits[pair] = bool(self.follows(np.array([pair[0]]), np.array([token]))[0])
                if size == end or self.fits[pair]:
                    last[end] = token
                    break
        ids, at = [], len(piece)
        while at:
            ids.append(last[at])
            at -= len(self.text[last[at]])
        return np.array(ids[::-1], "<u4").tobytes()


class Encoder:
    """Encodes whole texts; chunks seen before are looked up (a bounded memory).

    A text is cut before each blank or line break that follows other text and
    before each stop or comma that follows a letter or digit.  Pieces never
    cross such a cut, so every chunk has ids of its own.
    """

    def __init__(self, vocabulary: Vocabulary, view=lambda ids, vocabulary: ids, encode=None):
        self.vocabulary, self.view, self.known, self.older = vocabulary, view, {}, {}
        self.encode = encode or vocabulary.encode
        self.pieces = regex.compile(PIECES)
        self.uncut = re.compile(r"[\W_][.,]|^[.,]|\s[ \n]|\0")
        self.special = vocabulary.special and regex.compile(
            "(" + "|".join(map(regex.escape, sorted(vocabulary.special, key=len, reverse=True))) + ")")

    def _chunks(self, text: str) -> list[str]:
        """Keys of a text's chunks: ``\\0`` leads exact text, else a blank is left out."""
        if self.special and self.special.search(text):
            return [c for part in self.special.split(text) if part
                    for c in (["\0\0" + part] if part in self.vocabulary.special else self._chunks(part))]
        if self.uncut.search(text):
            return ["\0" + piece for piece in self.pieces.findall(text)]
        first, *rest = text.replace("\n", " \n").replace(".", " .").replace(",", " ,").split(" ")
        return ["\0" + first, *rest]

    def _learn(self, chunks: list[str]) -> None:
        words = [c for c in chunks if c.isalpha()]
        for chunk, ids in zip(words, self.encode([b" " + c.encode() for c in words]), strict=True):
            self.known[chunk] = self.view(ids, self.vocabulary)
        others = [c for c in chunks if not c.isalpha()]
        parts, pieces = [], {}
        for chunk in others:
            if chunk[:2] == "\0\0" and chunk[2:] in self.vocabulary.special:
                parts.append(None)
                continue
            text = chunk[1:] if chunk[:1] == "\0" else chunk if chunk[:1] in ("\n", ".", ",") else " " + chunk
            parts.append(own := self.pieces.findall(text))
            pieces.update(dict.fromkeys(own))
        ids = dict(zip(pieces, self.encode([p.encode("utf-8", "replace") for p in pieces]), strict=True))
        for chunk, own in zip(others, parts, strict=True):
            found = (np.array([self.vocabulary.special[chunk[2:]]], "<u4").tobytes() if own is None
                     else b"".join([ids[p] for p in own]))
            self.known[chunk] = self.view(found, self.vocabulary)

    def __call__(self, texts: Iterable[str | None]) -> Iterator[list]:
        """For every text (null: empty) the views of its chunks, in order."""
        texts = [t or "" for t in texts]
        for start in range(0, len(texts), DOCS_AT_ONCE):
            chunks = [self._chunks(t) for t in texts[start:start + DOCS_AT_ONCE]]
            if len(self.known) > CACHE_SIZE:
                self.known, self.older = {}, self.known
            new = set().union(*chunks) - self.known.keys()
            self.known.update((c, self.older[c]) for c in new & self.older.keys())
            self._learn(list(new - self.known.keys()))
            get = self.known.__getitem__
            for own in chunks:
                yield list(map(get, own))


def load(spark: SparkSession, path: str | None = None):
    """Broadcast a vocabulary file's tables (fixed size, whatever the corpus)."""
    return spark.sparkContext.broadcast(
        Vocabulary(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")))


def _digest_view(ids: bytes, vocabulary: Vocabulary) -> tuple[str, bytes]:
    numbers = np.frombuffer(ids, "<u4").tolist()
    return "".join([f"{i}," for i in numbers]), b"".join([vocabulary.text[i] for i in numbers])


def encoded(text: Column, vocabulary) -> Column:
    """The ids of each text (null: none) as ``array<int>``."""
    @F.pandas_udf("array<int>")
    def ids(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = Encoder(vocabulary.value)
        for texts in batches:
            yield pd.Series([np.frombuffer(b"".join(x), "<u4").astype(np.int32) for x in encoder(texts)],
                            index=texts.index, dtype=object)
    return ids(text)


def decoded(ids: Column, vocabulary) -> Column:
    """The text of ``array<int>`` ids; bytes that are no UTF-8 become replacement characters."""
    @F.pandas_udf("string")
    def text(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        tokens = vocabulary.value.text
        for rows in batches:
            yield pd.Series([None if r is None else b"".join([tokens[i] for i in r]).decode("utf-8", "replace")
                             for r in rows], index=rows.index, dtype=object)
    return text(ids)


def round_trip_digests(docs: DataFrame, vocabulary) -> DataFrame:
    """Encode every text, decode the ids again, and return digests of both.

    Null and empty texts have no tokens and the digests of an empty string.
    Other columns of ``docs`` are not read; repeated rows give repeated results.
    """
    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digests(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder = Encoder(vocabulary.value, _digest_view)
        for texts in batches:
            rows = []
            for views in encoder(texts):
                ids = "".join([v[0] for v in views])
                text = b"".join([v[1] for v in views]).decode("utf-8", "replace").encode()
                rows.append((ids.count(","), hashlib.sha256(ids[:-1].encode()).hexdigest(),
                             hashlib.sha256(text).hexdigest()))
            yield pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"], index=texts.index)

    return docs.select("doc_id", digests("text").alias("d")).select("doc_id", "d.*")


def corpus_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and encode/decode digests of the whole documents table."""
    return round_trip_digests(tables.read(spark, folder, "documents"), load(spark))
