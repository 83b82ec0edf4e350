"""Toxicity scores that see through disguised spelling.

Writers hide insults as "1d10t", "i d i o t" or "idiooot".  A noisy-channel decoder
restores such words: every character may stand for several letters or for none, and the
likeliest path under a character model of the corpus wins.  Restored words
are then matched with terms learned from labelled documents.
"""

from __future__ import annotations

import functools
import itertools
import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm import tables

#: Letters that digits and marks are written for.
STAND_INS = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g",
             "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "€": "e"}
#: Terms named by each toxic document, and the risk of learning any term by accident.
EXPLAINED, RISK = 4, 0.01
TERM_SIZES = (4, 5, 6, 7, 8)
#: A term may occur in one clean document for so many toxic ones, and each such document counts against it so often.
TOXIC_PER_CLEAN, CLEAN_COST = 10, 3
SEEN_SIZE = 1_000_000
#: Size of the bitmap that tells which documents may have a label.
ID_BITS = 1 << 24

_SPELLED_OUT = re.compile(r"(?<!\w)\w(?:[ ._*-]\w){3,}(?!\w)")
_STRETCHED = re.compile(r"([^\W\d_])\1\1")
_EDGES = re.compile(r"^[^\w@$!|+(€]+|(?:(?![\w])(?![@$|€]$).)+$|([^\w])\1+$")


class Decoder:
    """Viterbi search over the letters that a disguised word can stand for."""

    def __init__(self, triples: dict[str, int]):
        """``triples`` counts three letters in a row, in words with two blanks before them and one behind."""
        self.counts, self.contexts = Counter(triples), Counter()
        for triple, n in triples.items():
            self.contexts[triple[:2]] += n

    def _cost(self, context: str, letter: str) -> float:
        return -math.log((self.counts[context + letter] + 0.02) / (self.contexts[context] + 1))

    def restore(self, word: str) -> str:
        """The likeliest plain spelling of a lower-case ``word``."""
        paths = {"  ": (0.0, "")}
        before = ""
        for mark in word:
            letters = [(x, 1.0) for x in STAND_INS.get(mark, "")]
            if mark.isalpha():
                letters.append((mark, 0.0))
            if not mark.isalpha() or mark == before:
                letters.append(("", 9.0 if mark in STAND_INS else 1.5 if mark == before else 0.5))
            after: dict[str, tuple[float, str]] = {}
            for context, (cost, text) in paths.items():
                for letter, price in letters:
                    new = cost + price + (self._cost(context, letter) if letter else 0)
                    state = (context + letter)[-2:]
                    if state not in after or new < after[state][0]:
                        after[state] = (new, text + letter)
            paths, before = after, mark
        return min((cost + self._cost(context, " "), text) for context, (cost, text) in paths.items())[1]


def tokens_of(text: str | None) -> list[str]:
    """Lower-case words of a text; letters spelled out one by one are also joined to a word."""
    text = (text or "").lower()
    return text.split() + [re.sub(r"[ ._*-]", "", m) for m in _SPELLED_OUT.findall(text)]


def plain(token: str, decoder: Decoder | None) -> str:
    """A token without marks at its edges, restored if it looks disguised."""
    if token.isalpha() and not _STRETCHED.search(token):
        return token
    word = _EDGES.sub("", token)
    if word.isalpha() and not _STRETCHED.search(word):
        return word
    if decoder is None or not any(map(str.isalpha, word)):
        return ""
    return decoder.restore(word)


def _terms(word: str) -> Iterable[str]:
    """What a word can be recognised by: itself and its beginnings."""
    yield f"{word} "
    for size in TERM_SIZES:
        if len(word) >= size:
            yield word[:size]


class Lexicon:
    """Learned terms with the chance that a document holding them is toxic, and the decoder."""

    def __init__(self, terms: dict[str, float], rest: float, decoder: Decoder | None):
        self.terms, self.rest, self.decoder = terms, rest, decoder

    def weight(self, token: str) -> float:
        word = plain(token, self.decoder)
        return max((self.terms.get(t, 0.0) for t in _terms(word)), default=0.0) if word else 0.0


@functools.lru_cache(maxsize=100_000)
def _token_terms(token: str) -> tuple[str, ...]:
    """Terms of a token as it is written; a disguised one has none."""
    word = plain(token, None)
    return tuple(_terms(word)) if word else ()


def _document_terms(text: str | None) -> set[str]:
    return set(itertools.chain.from_iterable(map(_token_terms, set(tokens_of(text)))))


def _counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """How many toxic and clean documents hold each term; every document holds the empty one."""
    def rows(kind: int) -> pd.DataFrame:
        return pd.DataFrame({"term": list(held[kind]), "toxic": kind, "n": list(held[kind].values())})

    held = {0: Counter(), 1: Counter()}
    for batch in batches:
        for kind, text in zip(batch["toxic"], batch["text"], strict=True):
            held[kind].update(_document_terms(text) | {""})
            if len(held[kind]) > SEEN_SIZE:
                yield rows(kind)
                held[kind].clear()
    yield from (rows(kind) for kind in held if held[kind])


def _listed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Every term of every document."""
    for batch in batches:
        for i in range(0, len(batch), 400):
            part = batch.iloc[i:i + 400]
            rows = [(doc, term) for doc, text in zip(part["doc_id"], part["text"], strict=True) for term in _document_terms(text)]
            yield pd.DataFrame(rows, columns=["doc_id", "term"])


def _best_terms(terms: list[str]) -> list[str]:
    """The first few of a document's terms, none of them the beginning of another."""
    picked = []
    for term in terms:
        if len(picked) < EXPLAINED and not any(t.startswith(term) or term.startswith(t) for t in picked):
            picked.append(term)
    return picked


def _labelled(docs: DataFrame, known: DataFrame) -> DataFrame:
    """Texts of the documents in ``known`` with their labels.

    Both tables may be large, so they are joined by a shuffle.  Before it, a bitmap of hashed ids, which has the same size
    for any corpus, keeps most texts without a label out.
    """
    place, bit = F.pmod(F.xxhash64(F.col("doc_id").cast("long")), F.lit(ID_BITS)), F.expr("shiftleft(1L, cast(_place % 64 as int))")
    marks = (known.select(place.alias("_place")).groupBy(F.floor(F.col("_place") / 64).alias("_word")).agg(F.bit_or(bit).alias("_bits")))
    placed = docs.select("doc_id", "text", place.alias("_place")).withColumn("_word", F.floor(F.col("_place") / 64))
    likely = placed.join(F.broadcast(marks), "_word").where(F.col("_bits").bitwiseAND(bit) != 0)
    return likely.select("doc_id", "text").join(known.hint("merge"), "doc_id")


def train(docs: DataFrame, labels: DataFrame) -> Lexicon:
    """Learn terms and the character model from all labelled documents among ``docs``.

    Every toxic document names the few terms that set toxic documents apart best, and a term is learned if enough
    documents name it.  So copies of one document, which share all their words, add few terms.  Enough are so many that,
    among all terms of the corpus, hardly one would be in as many toxic documents only by accident.
    Without toxic examples no term is learned.  Labels of documents that are not in ``docs`` have no influence.
    """
    known = labels.where("toxic in (0, 1) and doc_id is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic")).distinct()
    counts = tables.store(_labelled(docs, known).select("toxic", "text").mapInPandas(_counted, "term string, toxic int, n long").groupBy("term")
                          .agg(F.sum(F.col("n") * F.col("toxic")).alias("bad"), F.sum(F.col("n") * (1 - F.col("toxic"))).alias("good")), "toxic-terms")
    toxic, harmless = next(((r["bad"], r["good"]) for r in counts.where("term = ''").collect()), (0, 0))
    support = math.log((counts.count() + 1) / RISK) / -math.log((toxic + 1) / (toxic + harmless + 2))
    gain = F.col("bad") - CLEAN_COST * F.col("good")
    best = counts.where((F.col("term") != "") & (gain >= support) & (F.col("good") * TOXIC_PER_CLEAN <= F.col("bad")))
    found = tables.store(_labelled(docs, known.where("toxic = 1")).select("doc_id", "text").mapInPandas(_listed, "doc_id long, term string").join(best, "term"), "toxic-finds")
    order = F.struct((-gain).alias("gain"), (-F.length("term")).alias("size"), "term")
    named = (found.groupBy("doc_id").agg(F.array_sort(F.collect_set(order)).alias("terms"))
             .select(F.explode(F.udf(_best_terms, "array<string>")(F.col("terms.term"))).alias("term")).groupBy("term").agg(F.count("*").alias("named")))
    chosen = best.join(named, "term").where(F.col("named") - CLEAN_COST * F.col("good") >= support)
    learned = {r["term"]: r["bad"] / (r["bad"] + r["good"] + 1) for r in chosen.collect()}
    explained = found.join(chosen.select("term"), "term", "left_semi").select("doc_id").distinct().count()
    # Whole words end in a blank.
    padded, held = F.concat(F.lit("  "), "term"), F.col("bad") + F.col("good")
    triples = (counts.where(F.col("term").endswith(" ") & (held > 1))
               .select(held.alias("n"), F.explode(F.transform(F.sequence(F.lit(1), F.length(padded) - 2), lambda i: F.substring(padded, i, 3))).alias("triple"))
               .groupBy("triple").agg(F.sum("n").alias("n")).collect())
    decoder = Decoder({r["triple"]: r["n"] for r in triples})
    missed = toxic - explained
    return Lexicon(learned, min(0.25, (missed + 0.1) / (missed + harmless + 1)), decoder)


def toxicity(text: Column, lexicon) -> Column:
    """Chance that each whole text is toxic, from its distinct learned terms; null and empty texts have the lowest."""
    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        learned, seen, weights = lexicon.value, set(), {}
        for texts in batches:
            out = []
            for i in range(0, len(texts), 400):
                docs = [set(tokens_of(t)) for t in texts.iloc[i:i + 400]]
                if len(seen) > SEEN_SIZE:
                    seen.clear()
                for token in (new := set().union(*docs) - seen):
                    if weight := learned.weight(token):
                        weights[token] = weight
                seen |= new
                for tokens in docs:
                    clean = 1 - learned.rest
                    for token in tokens & weights.keys():
                        clean *= 1 - weights[token]
                    out.append(1 - clean)
            yield pd.Series(out, index=texts.index, dtype="float64")
    return score(text)


def assess(docs: DataFrame, labels: DataFrame, held_out: Column, threshold: float = 0.3) -> DataFrame:
    """Score every document with terms learned from labelled documents that are not held out."""
    lexicon = docs.sparkSession.sparkContext.broadcast(train(docs.where(~held_out), labels))
    return (docs.select("doc_id", held_out.alias("held_out"), toxicity(F.col("text"), lexicon).alias("score"))
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))


def corpus_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of the whole documents table; a quarter of the labels is never learned from."""
    return assess(tables.read(spark, folder, "documents"), tables.read(spark, folder, "labels"),
                  tables.fold(F.col("doc_id"), 4) == 2)
