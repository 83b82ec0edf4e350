"""Language identification by a bidirectional recurrent network over bytes.

The network reads every word's bytes in both directions and gives each
position a distribution over languages; a document's distribution is the mean over all
its positions.  States start anew with each word, so a word's positions are computed once
per worker and then looked up, whichever documents it occurs in.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm import tables

#: Labelled documents sampled per language for training.
SAMPLED_DOCS = 600
#: With more languages than this, fewer documents of each are sampled, and training takes more steps.
MANY_LANGUAGES = 100
UNDETERMINED = "und"
#: Training follows the states through at most so many letters at a time; prediction reads words of any length whole.
LETTERS = 48
#: Bytes whose states are computed together.
POSITIONS = 200_000
#: What a Python worker remembers at most: words, bytes of their results, and letters.
CACHE_WORDS, CACHE_BYTES, CACHE_LETTERS = 600_000, 48_000_000, 20_000_000


def words_of(text: str | None) -> list[str]:
    """Lower-case words; stops and commas separate, other marks stay part of a word."""
    return (text or "").lower().replace(".", " ").replace(",", " ").split()


class ByteTagger:
    """Gated recurrent units in both directions and a softmax at every byte."""

    def __init__(self, labels: list[str], hidden: int = 16, seed: int = 7):
        rng, k = np.random.default_rng(seed), hidden
        self.labels, self.hidden = labels, hidden
        self.weights = {"out": np.zeros((2 * k, len(labels)), np.float32), "bias": np.zeros(len(labels), np.float32)}
        for side in "fb":
            self.weights[f"in_{side}"] = rng.normal(0, 0.3, (256, 3 * k)).astype(np.float32)
            self.weights[f"state_{side}"] = rng.normal(0, k ** -0.5, (k, 3 * k)).astype(np.float32)

    def _read(self, side: str, codes: np.ndarray, live: np.ndarray, learning: bool = True) -> tuple[np.ndarray, list]:
        """States after each byte; ``codes`` is (position, word), longest words first.  Gates are kept only for learning."""
        k, table, matrix = self.hidden, self.weights[f"in_{side}"], self.weights[f"state_{side}"]
        states, saved = np.zeros((len(live) + 1, codes.shape[1], k), np.float32), []
        for t, n in enumerate(live):
            old = states[t, :n]
            x, h = table[codes[t, :n]], old @ matrix
            gates = 1 / (1 + np.exp(-(x[:, :2 * k] + h[:, :2 * k])))
            update, reset = gates[:, :k], gates[:, k:]
            new = np.tanh(x[:, 2 * k:] + reset * h[:, 2 * k:])
            states[t + 1, :n] = new + update * (old - new)
            if learning:
                saved.append((update, reset, new, h[:, 2 * k:]))
        return states, saved

    def _back(self, side: str, codes: np.ndarray, live: np.ndarray, states: np.ndarray, saved: list,
              wanted: np.ndarray, slopes: dict) -> None:
        """Backpropagation through time: ``wanted`` holds the loss's slope at every state."""
        k, matrix = self.hidden, self.weights[f"state_{side}"]
        table, inner = np.zeros((256, 3 * k), np.float32), np.zeros_like(matrix)
        carry = np.zeros((codes.shape[1], k), np.float32)
        for t in range(len(live) - 1, -1, -1):
            n, old = live[t], states[t, :live[t]]
            update, reset, new, h = saved[t]
            d = carry[:n] + wanted[t, :n]
            d_new = d * (1 - update) * (1 - new ** 2)
            d_x = np.concatenate([d * (old - new) * update * (1 - update), d_new * h * reset * (1 - reset), d_new], 1)
            d_h = d_x.copy()
            d_h[:, 2 * k:] *= reset
            inner += old.T @ d_h
            np.add.at(table, codes[t, :n], d_x)
            carry[:n] = d * update + d_h @ matrix.T
        slopes[f"in_{side}"], slopes[f"state_{side}"] = table, inner

    def _layout(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Bytes by (position, word), words sorted longest first; also where each byte lies read backwards."""
        sizes = np.array([len(w) for w in words])
        codes = np.zeros((sizes[0], len(words)), np.uint8)
        where = np.arange(sizes[0])[:, None]
        inside = where < sizes
        codes.T[inside.T] = np.frombuffer(b"".join(words), np.uint8)
        return codes, np.where(inside, sizes - 1 - where, 0), inside, inside.sum(1)

    def _tag(self, words: list[bytes]) -> tuple:
        codes, mirror, inside, live = self._layout(words)
        column = np.arange(len(words))
        turned = codes[mirror, column]
        ahead, behind = self._read("f", codes, live), self._read("b", turned, live)
        both = np.concatenate([ahead[0][1:], behind[0][1:][mirror, column]], 2)
        return codes, turned, mirror, inside, live, ahead, behind, both, self._odds(both)

    def _odds(self, both: np.ndarray) -> np.ndarray:
        """Distributions over languages, from the states of both directions."""
        logits = both @ self.weights["out"] + self.weights["bias"]
        odds = np.exp(logits - logits.max(2, keepdims=True))
        return odds / odds.sum(2, keepdims=True)

    def tag(self, words: list[bytes]) -> np.ndarray:
        """For each word, of any length but 0, its positions' distributions, summed."""
        out = np.zeros((len(words), len(self.labels)), np.float32)
        order = sorted(range(len(words)), key=lambda i: -len(words[i]))
        room, i = POSITIONS * MANY_LANGUAGES // max(MANY_LANGUAGES, len(self.labels)), 0
        while i < len(order):
            part = order[i:i + min(4096, max(1, room // len(words[order[i]])))]
            codes, mirror, inside, live = self._layout([words[j] for j in part])
            column = np.arange(len(part))
            ahead = self._read("f", codes, live, learning=False)[0][1:]
            behind = self._read("b", codes[mirror, column], live, learning=False)[0][1:]
            rows = max(1, room // len(part))
            for t in range(0, len(live), rows):
                here = slice(t, t + rows)
                odds = self._odds(np.concatenate([ahead[here], behind[mirror[here], column]], 2))
                out[part] += (odds * inside[here, :, None]).sum(0)
            i += len(part)
        return out

    def train(self, words: list[bytes], targets: np.ndarray, steps: int = 400, batch: int = 512, rate: float = 0.01) -> None:
        """Adam on the cross-entropy of every position, each labelled with its document's language."""
        rng = np.random.default_rng(1)
        mean, spread = ({k: np.zeros_like(v) for k, v in self.weights.items()} for _ in range(2))
        for step in range(1, steps + 1):
            chosen = sorted(rng.integers(0, len(words), batch), key=lambda i: -len(words[i]))
            codes, turned, mirror, inside, live, ahead, behind, both, odds = self._tag([words[i] for i in chosen])
            odds[:, np.arange(batch), targets[chosen]] -= 1
            error = odds * (inside / inside.sum())[:, :, None].astype(np.float32)
            slopes = {"out": np.tensordot(both, error, ((0, 1), (0, 1))), "bias": error.sum((0, 1))}
            at_states = error @ self.weights["out"].T
            k, column = self.hidden, np.arange(batch)
            self._back("f", codes, live, *ahead, at_states[:, :, :k], slopes)
            self._back("b", turned, live, *behind, at_states[:, :, k:][mirror, column], slopes)
            for name, slope in slopes.items():
                mean[name] += 0.1 * (slope - mean[name])
                spread[name] += 0.01 * (slope ** 2 - spread[name])
                size = rate * (1 - step / (steps + 1)) * np.sqrt(1 - 0.99 ** step) / (1 - 0.9 ** step)
                self.weights[name] -= size * mean[name] / (np.sqrt(spread[name]) + 1e-8)


def train(docs: DataFrame, sampled_docs: int = SAMPLED_DOCS, steps: int = 400) -> ByteTagger | None:
    """Learn the languages in ``docs.lang`` from a bounded sample; None if no text has a language.

    Every language is learned, from about ``sampled_docs`` whole documents of each (fewer if there are many languages).
    Their words are counted in Spark, and only as many as training uses are drawn, each as often as its count asks for.
    """
    known = docs.where("lang is not null and text is not null").select("lang", "text")
    counts = known.groupBy("lang").count().collect()
    if not counts:
        return None
    crowd = max(1.0, len(counts) / MANY_LANGUAGES)
    # At least so many that chance leaves no language out.
    wanted = max(min(sampled_docs, 20), sampled_docs / crowd)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            seen = Counter((lang, word[i:i + LETTERS]) for lang, text in zip(batch["lang"], batch["text"], strict=True)
                           for word in words_of(text) if any(map(str.isalpha, word)) for i in range(0, len(word), LETTERS))
            yield pd.DataFrame([(*key, n) for key, n in seen.items()], columns=["lang", "word", "n"])

    shares = {r["lang"]: min(1.0, wanted / r["count"]) for r in counts}
    words = tables.keep(known.sampleBy("lang", shares, seed=3).mapInPandas(count, "lang string, word string, n long")
                        .groupBy("lang", "word").agg(F.sum("n").alias("n")))
    each = 200_000 * crowd / len(counts)
    chance = F.pmod(F.xxhash64("lang", "word"), F.lit(1_000_000)) / 1_000_000
    drawn = (words.join(words.groupBy("lang").agg(F.sum("n").alias("total")), "lang")
             .select("lang", "word", F.floor(F.col("n") * each / F.col("total") + chance).cast("int").alias("times"))
             .where("times > 0").orderBy("lang", "word").collect())
    if not drawn:
        return None
    labels = sorted(shares)
    place = {lang: i for i, lang in enumerate(labels)}
    model, times = ByteTagger(labels), [r["times"] for r in drawn]
    model.train([w for r in drawn for w in [r["word"].encode("utf-8", "replace")] * r["times"]],
                np.repeat([place[r["lang"]] for r in drawn], times), int(steps * crowd))
    return model


def languages(text: Column, model) -> Column:
    """``struct<lang, score>``: the likeliest language of each whole text and its mean probability.

    ``und`` with score 0 if the text is null or has no letter, or nothing was learned.  ``model`` is a
    broadcast :class:`ByteTagger` or None.
    """
    @F.pandas_udf("lang string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        tagger = model.value
        size = len(tagger.labels) if tagger else 1
        crowd = max(1.0, size / MANY_LANGUAGES)
        rows, sums, letters = {}, np.zeros((min(CACHE_WORDS, CACHE_BYTES // 4 // (size + 1)), size + 1), np.float32), 0
        together = max(1, int(400 / crowd))

        def learn(words: list[str]) -> None:
            nonlocal sums, letters
            if len(words) > len(sums):
                sums = np.zeros((len(words), size + 1), np.float32)
            data = [w.encode("utf-8", "replace") for w in words]
            tagged = np.column_stack([tagger.tag(data), np.array([len(w) for w in data], np.float32)])
            letters += sum(map(len, words))
            start = len(rows)
            sums[start:start + len(words)] = tagged
            rows.update(zip(words, range(start, start + len(words)), strict=True))

        for texts in batches:
            out = []
            for i in range(0, len(texts), together):
                docs = [words_of(t) for t in texts.iloc[i:i + together]]
                new = set().union(*docs)
                silent = {w for w in new if not w.isalpha() and not any(map(str.isalpha, w))}
                new -= silent
                if tagger is None:
                    out += [(UNDETERMINED, 0.0)] * len(docs)
                    continue
                if len(rows) + len(new - rows.keys()) > len(sums) or letters > CACHE_LETTERS:
                    rows.clear()
                    letters = 0
                learn(list(new - rows.keys()))
                for words in docs:
                    found = [rows[w] for w in words if w not in silent] if silent else list(map(rows.__getitem__, words))
                    total = sums[found].sum(0, dtype=np.float64)
                    best = int(total[:size].argmax())
                    out.append((tagger.labels[best], min(1.0, total[best] / total[size])) if total[size] else (UNDETERMINED, 0.0))
            yield pd.DataFrame(out, columns=["lang", "score"], index=texts.index)
    return predict(text)


def identify(docs: DataFrame, held_out: Column) -> DataFrame:
    """Predict the language of every document with a network trained on those not held out."""
    model = docs.sparkSession.sparkContext.broadcast(train(docs.where(~held_out)))
    return (docs.select("doc_id", held_out.alias("held_out"), languages(F.col("text"), model).alias("l"))
            .select("doc_id", "held_out", F.col("l.lang").alias("lang_pred"), "l.score"))


def corpus_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Languages of the whole documents table; a quarter of the documents is never learned from."""
    return identify(tables.read(spark, folder, "documents"), tables.fold(F.col("doc_id"), 4) == 2)
