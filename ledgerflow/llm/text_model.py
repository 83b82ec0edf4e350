"""Log-probabilities of texts under a hidden Markov model with word classes.

Latent states emit word classes, and a class emits its words by their share of the corpus.  Frequent
words are classes of their own; the others share a class with words that end alike.
States are trained by Baum-Welch: every task sums expected counts over its documents, Spark adds
them up, and only the totals, whose size is fixed, reach the driver.  The scaled forward
recursion then gives the exact likelihood of each whole text.
"""

from __future__ import annotations

import itertools
import string
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm import tables

#: At most so many words are counted in a broadcast table; the rest are counted by a join.
FREQUENT = 200_000
#: Classes: the most frequent words, then word endings, then the end of a text.
OWN_CLASS, CLASSES = 150, 256
END = CLASSES - 1
SMOOTHING = 0.1
STATES, ROUNDS = 8, 6
#: Tokens whose chances a training task holds in memory at a time.
POSITIONS = 2_000_000


def _ending(word: bytes) -> int:
    """Class of a word that has none of its own."""
    return OWN_CLASS + zlib.crc32(word[-3:]) % (END - OWN_CLASS)


def _ending_column() -> Column:
    """The same class, of the column ``word``."""
    return (OWN_CLASS + F.crc32(F.expr("right(cast(word as binary), 3)")) % (END - OWN_CLASS)).cast("int")


def word_counts(docs: DataFrame) -> DataFrame:
    """How often each word occurs: ``word``, ``n``.  A-Z count as a-z; white space separates."""
    lower = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    return (docs.select(F.explode(F.split(lower, r"[\x20\x09-\x0D]+")).alias("word")).where("word <> ''")
            .groupBy("word").agg(F.count("*").alias("n")))


def _log_share(count, total: float, distinct: float):
    return np.log10((count + SMOOTHING) / (total + SMOOTHING * (distinct + 1)))


class Words:
    """Counts of the frequent words, and totals by class."""

    def __init__(self, counts: DataFrame, texts: int):
        # Bands of similar counts, so that no task sends more words than are kept in all.
        band, taken, least = F.floor(F.log("n") * 20), 0, None
        for r in counts.groupBy(band.alias("band")).count().orderBy(F.desc("band")).collect():
            taken += r["count"]
            if taken > FREQUENT:
                break
            least = r["band"]
        top = [] if least is None else sorted(counts.where(band >= least).collect(), key=lambda r: (-r["n"], r["word"]))
        # Words with a class of their own come first, however many words are as frequent as they.
        first = counts.orderBy(F.desc("n"), "word").limit(OWN_CLASS).collect()
        known = {r["word"].encode(): r["n"] for r in [*first, *top]}
        self.rows = {w: i for i, w in enumerate(known)}
        own = list(self.rows)[:OWN_CLASS]
        self.classes = np.array([i if i < OWN_CLASS else _ending(w) for w, i in self.rows.items()], np.uint8)
        self.counts = np.array(list(known.values()), np.float64)
        rest = (counts.where(~F.col("word").isin([w.decode() for w in own])).groupBy(_ending_column().alias("class"))
                .agg(F.sum("n").alias("n"), F.count("*").alias("distinct")).collect())
        self.total, self.distinct = np.zeros(CLASSES), np.zeros(CLASSES)
        self.total[:len(own)], self.distinct[:len(own)] = self.counts[:len(own)], 1
        for r in rest:
            self.total[r["class"]], self.distinct[r["class"]] = r["n"], r["distinct"]
        self.total[END], self.distinct[END] = texts, min(texts, 1)
        self.tokens, self.vocabulary = self.total.sum(), self.distinct.sum()

    def logs(self, counts: np.ndarray, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Logarithms of each word's share of the corpus and of its class."""
        return (_log_share(counts, self.tokens, self.vocabulary),
                _log_share(counts, self.total[classes], self.distinct[classes]))


class LatentStates:
    """Start, transition and emission chances of the hidden Markov model."""

    def __init__(self, seed: int = 3):
        rng = np.random.default_rng(seed)
        self.start = np.full(STATES, 1 / STATES)
        self.move = np.full((STATES, STATES), 0.1 / STATES) + 0.9 * np.eye(STATES)
        self.emit = rng.dirichlet(np.full(CLASSES, 5.0), STATES)

    def expected(self, texts: list[np.ndarray], positions: int = POSITIONS) -> np.ndarray:
        """Expected start, transition and emission counts over whole class sequences, none of them empty, in one vector.

        At most about ``positions`` chances are held at a time: longer ones are handled in blocks, last block first.  Of
        each block only the chances just before it are kept; the others are then computed again.
        """
        texts = sorted(texts, key=len, reverse=True)
        sizes = np.array([len(t) for t in texts])
        begin, flat = np.cumsum(sizes) - sizes, np.concatenate(texts)
        live = np.searchsorted(-sizes, -np.arange(sizes[0]))
        edges = [*np.flatnonzero(np.diff(np.cumsum(live) // positions, prepend=-1)), len(live)]
        move, emit = self.move.astype(np.float32), np.ascontiguousarray(self.emit.T, np.float32)

        def forward(now: np.ndarray, a: int, b: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            """Chances of the states at positions ``a`` to ``b``, their scales and the classes there."""
            sizes, at = live[a:b], 0
            text = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            seen = flat[begin[text] + np.repeat(np.arange(a, b), sizes)]
            chances, scale = emit[seen], np.empty((len(seen), 1), np.float32)
            for t, n in enumerate(sizes.tolist(), a):
                here = chances[at:at + n]
                here *= now[:n] @ move if t else now
                scale[at:at + n] = total = here.sum(1, keepdims=True)
                here /= total
                now, at = here, at + n
            return chances, scale, seen

        before = [np.tile(self.start.astype(np.float32), (len(texts), 1))]
        for a, b in itertools.pairwise(edges):
            block = forward(before[-1], a, b)
            before.append(block[0][-live[b - 1]:].copy())
        behind, back = np.ones((len(texts), STATES), np.float32), np.ascontiguousarray(move.T)
        starts, moves, emits = np.zeros(STATES), np.zeros((STATES, STATES)), np.zeros((STATES, CLASSES))
        for i in range(len(edges) - 2, -1, -1):
            a, b = edges[i], edges[i + 1]
            chances, scale, seen = block if b == len(live) else forward(before[i], a, b)
            follows, at = emit[seen] / scale, len(seen)
            for n in live[a:b][::-1].tolist():
                here = follows[at - n:at]
                here *= behind[:n]
                behind[:n] = here @ back
                at -= n
            first = live[a]
            if a:
                moves += before[i][:first].T @ follows[:first]
            last = np.arange(first, len(seen)) - np.repeat(live[a:b - 1], live[a + 1:b])
            moves += chances[last].T @ follows[first:]
            follows *= chances * scale / emit[seen]
            if not a:
                starts = follows[:first].sum(0)
            for k in range(STATES):
                emits[k] += np.bincount(seen, follows[:, k], CLASSES)
        return np.concatenate([starts, (moves * self.move).ravel(), emits.ravel()])

    def learn(self, counts: np.ndarray) -> None:
        """Take over expected counts, each with a little added."""
        parts = np.split(counts, [STATES, STATES + STATES ** 2])
        shaped = [p.reshape(s) + 0.01 for p, s in zip(parts, [(STATES,), (STATES, STATES), (STATES, CLASSES)], strict=True)]
        self.start, self.move, self.emit = (p / p.sum(-1, keepdims=True) for p in shaped)

    def log10(self, texts: list[np.ndarray]) -> np.ndarray:
        """Exact log-likelihood of whole class sequences, none of them empty."""
        order = np.argsort([-len(t) for t in texts], kind="stable")
        sizes = np.array([len(texts[i]) for i in order])
        begin, flat = np.cumsum(sizes) - sizes, np.concatenate([texts[i] for i in order])
        emit, total, now = np.ascontiguousarray(self.emit.T), np.zeros(len(texts)), np.tile(self.start, (len(texts), 1))
        n = len(texts)
        for t in range(sizes[0]):
            while sizes[n - 1] <= t:
                n -= 1
            now = (now[:n] @ self.move if t else now) * emit[flat[begin[:n] + t]]
            scale = now.sum(1)
            total[:n] += np.log10(scale)
            now /= scale[:, None]
        out = np.empty(len(texts))
        out[order] = total
        return out


def _classified(docs: DataFrame, held_out: Column, words) -> DataFrame:
    """Texts as class sequences, with the logarithms of their frequent words and a list of the others."""
    def classify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = words.value
        logs, in_class = known.logs(known.counts, known.classes)
        end = [x[0] for x in known.logs(known.total[[END]], np.array([END]))]
        for batch in batches:
            rows = []
            for text in batch["text"]:
                tokens = (text or "").encode("utf-8", "replace").lower().split()
                found = np.array([known.rows.get(w, -1) for w in tokens], np.int64)
                rare = [tokens[i] for i in np.flatnonzero(found < 0)]
                classes = known.classes[found] if len(known.classes) else np.zeros(len(found), np.uint8)
                classes[found < 0] = [_ending(w) for w in rare]
                found = found[found >= 0]
                rows.append((len(tokens) + 1, len(found) + int(known.total[END] > 0), logs[found].sum() + end[0],
                             in_class[found].sum() + end[1], classes.tobytes() + bytes([END]), [w.decode() for w in rare]))
            yield pd.concat([batch[["doc_id", "held_out"]].reset_index(drop=True), pd.DataFrame(
                rows, columns=["n_tokens", "n_known", "base", "in_class", "classes", "rare"])], axis=1)

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), held_out.alias("held_out"), "text")
            .mapInPandas(classify, "doc_id long, held_out boolean, n_tokens long, n_known long, base double, "
                                   "in_class double, classes binary, rare array<string>")
            .withColumn("row", F.monotonically_increasing_id()))


def _train(texts: DataFrame) -> LatentStates:
    """Baum-Welch; every round counts all training texts, each from its start to its end."""
    states = LatentStates()

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total, waiting, size = np.zeros(STATES + STATES ** 2 + STATES * CLASSES), [], 0
        for batch in batches:
            for data in batch["classes"]:
                waiting.append(np.frombuffer(data, np.uint8))
                size += len(data)
                if size >= POSITIONS // 2:
                    total, waiting, size = total + states.expected(waiting), [], 0
        if waiting:
            total += states.expected(waiting)
        if total.any():
            yield pd.DataFrame({"slot": np.arange(len(total)), "value": total})

    for _ in range(ROUNDS):
        sums = (texts.where(~F.col("held_out")).select("classes").mapInPandas(count, "slot int, value double")
                .groupBy("slot").agg(F.sum("value").alias("value")).orderBy("slot").collect())
        if sums:
            states.learn(np.array([r["value"] for r in sums]))
    return states


def score(docs: DataFrame, held_out: Column) -> DataFrame:
    """Score every text with a model of those not held out, beside a smoothed word-frequency score.

    A null or empty text consists of its end only.  Words that the training texts lack share one
    small chance, in the whole vocabulary as in each class.
    """
    context = docs.sparkSession.sparkContext
    training = docs.where(~held_out)
    counts = tables.keep(word_counts(training))
    words = context.broadcast(known := Words(counts, training.count()))
    texts = tables.store(_classified(docs, held_out, words), "classes")
    states = context.broadcast(_train(texts))

    @F.pandas_udf("double")
    def likelihood(classes: pd.Series) -> pd.Series:
        return pd.Series(states.value.log10([np.frombuffer(c, np.uint8) for c in classes]), index=classes.index)

    totals = F.array(*[F.lit(float(x)) for x in known.total]), F.array(*[F.lit(float(x)) for x in known.distinct])

    def share(total: Column, distinct: Column) -> Column:
        return F.log10((F.coalesce("n", F.lit(0)) + SMOOTHING) / (total + SMOOTHING * (distinct + 1)))

    rare = (texts.select("row", F.explode("rare").alias("word")).join(counts, "word", "left")
            .select("row", F.col("n").isNotNull().cast("long").alias("k"), share(F.lit(float(known.tokens)), F.lit(float(known.vocabulary))).alias("b"),
                    share(F.get(totals[0], _ending_column()), F.get(totals[1], _ending_column())).alias("c"))
            .groupBy("row").agg(F.sum("k").alias("k"), F.sum("b").alias("b"), F.sum("c").alias("c")))
    return (texts.select("row", "doc_id", "held_out", "n_tokens", "n_known", "base", "in_class", likelihood("classes").alias("latent"))
            .join(rare, "row", "left").na.fill(0, ["k", "b", "c"])
            .select("doc_id", "held_out", "n_tokens", (F.col("n_known") + F.col("k")).alias("n_known"),
                    F.lit(int(known.tokens)).cast("long").alias("train_tokens"), (F.col("base") + F.col("b")).alias("base_score"),
                    (F.col("latent") + F.col("in_class") + F.col("c")).alias("score")))


def corpus_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of the whole documents table; a tenth of the documents is never learned from."""
    return score(tables.read(spark, folder, "documents"), tables.fold(F.col("doc_id"), 10) == 0)
