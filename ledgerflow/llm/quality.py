"""Text quality: counting rules, and a likelihood ratio between trusted texts and the whole corpus."""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm import tables

#: Buckets that n-grams are hashed into, and the mean log-ratio of its n-grams that a text must reach.
BUCKETS, LEAST = 1 << 14, -0.1
#: Most trusted texts that the target's n-grams are counted in.
TRUSTED = 200_000

WORD, BLANKS, SYMBOLS = r"[^\x20\x09-\x0D]", r"[\x20\x09-\x0D]+", "[#*$%&|<>]"


def _both(a: Column, b: Column) -> Column:
    return F.xxhash64(a, b)


def with_rules(documents: DataFrame) -> DataFrame:
    """Adds what the counting rules measure in ``text`` (null: no word), and ``base_failed``.

    ``n_words``; ``word_chars``, their characters; ``n_symbols``, characters of ``#*$%&|<>``; ``n_dup_lines``, lines with a word that equal
    an earlier one; ``n_repeat_words``, words inside three-word windows that occur twice or more in the text.
    ``base_failed``: under 50 words, or over half of them repeated.
    """
    text, none = F.coalesce("text", F.lit("")), F.lit(0)
    rows = documents.withColumn("_words", F.array_remove(F.split(text, BLANKS), ""))
    rows = rows.withColumn("_lines", F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD)))
    rows = rows.withColumn("_h", F.transform("_words", lambda word: F.xxhash64(word)))
    # Neighbours meet by zipping shifted arrays, never by looking into an array from a lambda: if the optimizer
    # inlined that array, it would be built anew for every element.
    pairs = F.zip_with(F.slice("_h", 1, F.greatest(F.size("_h") - 2, none)), F.slice("_h", 2, F.greatest(F.size("_h") - 2, none)), _both)
    rows = rows.withColumn("_w", F.zip_with(pairs, F.slice("_h", 3, F.size("_h")), _both))
    # Only where a window repeats at all are they sorted, so that equal ones become neighbours.
    repeats = F.size(F.array_distinct("_w")) < F.size("_w")
    rows = rows.withColumn("_s", F.when(repeats, F.sort_array(F.transform("_w", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    again = F.flatten(F.array_compact(F.zip_with(F.slice("_s", 1, F.size("_s") - 1), F.slice("_s", 2, F.size("_s")),
                                                 lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"])))))
    covered = F.array_distinct(F.flatten(F.transform(again, lambda i: F.array(i, i + 1, i + 2))))
    measures = {
        "n_words": F.size("_h"), "word_chars": F.length(F.array_join("_words", "")),
        "n_symbols": F.when(text.rlike(SYMBOLS), F.length(F.regexp_replace(text, "[^#*$%&|<>]+", ""))).otherwise(none),
        "n_dup_lines": F.size("_lines") - F.size(F.array_distinct("_lines")),
        "n_repeat_words": F.when(F.col("_s").isNotNull(), F.size(covered)).otherwise(none)}
    rows = rows.withColumns({name: column.cast("long") for name, column in measures.items()}).drop("_words", "_h", "_lines", "_w", "_s")
    return rows.withColumn("base_failed", (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")))


def with_grams(documents: DataFrame) -> DataFrame:
    """Adds ``grams``: the buckets of the text's tokens and of all pairs of neighbouring tokens.

    Tokens are runs of letters and digits, and runs of other signs.
    """
    tokens = F.regexp_extract_all(F.coalesce("text", F.lit("")), F.lit(r"[\p{L}\p{N}]+|[^\p{L}\p{N}\s]+"), F.lit(0))

    def bucket(*parts: Column) -> Column:
        return F.pmod(F.xxhash64(*parts), F.lit(BUCKETS)).cast("short")

    rows = documents.withColumn("_t", F.transform(tokens, lambda t: F.xxhash64(t)))
    pairs = F.zip_with(F.slice("_t", 1, F.greatest(F.size("_t") - 1, F.lit(0))), F.slice("_t", 2, F.size("_t")), lambda a, b: bucket(a, b))
    return rows.withColumn("grams", F.concat(F.transform("_t", lambda t: bucket(t)), pairs)).drop("_t")


def log_ratios(documents: DataFrame, trusted: DataFrame) -> list[float]:
    """For each bucket, how much likelier it is in trusted texts than in all: the difference of log chances.

    ``documents`` has ``doc_id`` and ``text``; ``trusted`` has the ids of trusted texts.  The corpus multinomial counts every text, the
    target's a random ``TRUSTED`` of the trusted ones, or all if fewer; their ids are few enough to be broadcast, so no text is shuffled.
    The corpus counts are smoothed by one; the target is drawn towards the corpus, so that few trusted texts say little.  Without
    any, all ratios are zero.
    """
    def counts(rows: DataFrame) -> dict[int, int]:
        # The outer form keeps the optimizer from cutting n-grams a second time to skip empty texts.
        found = with_grams(rows).select(F.explode_outer("grams").alias("gram")).groupBy("gram").count().collect()
        return {r["gram"]: r["count"] for r in found if r["gram"] is not None}

    drawn = trusted.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRUSTED)
    target, raw = counts(documents.join(F.broadcast(drawn), "doc_id", "left_semi")), counts(documents)
    if not target:
        return [0.0] * BUCKETS
    seen, total = sum(target.values()), sum(raw.values())
    chances = [(raw.get(i, 0) + 1) / (total + BUCKETS) for i in range(BUCKETS)]
    return [log((target.get(i, 0) + BUCKETS * chance) / (seen + BUCKETS) / chance) for i, chance in enumerate(chances)]


def judge(documents: DataFrame, trusted: DataFrame, least: float = LEAST) -> DataFrame:
    """Rule measures of every text, its ``score``, and whether it is ``kept``.

    The score is the log-likelihood ratio of the text's hashed n-grams between ``trusted`` texts (their ``doc_id``) and all
    ``documents``, divided by their number; 0 for a text without any.  Texts that fail the rules, or score under ``least``, are not kept.
    ``documents`` has ``doc_id`` and ``text``; other columns stay.  Null texts are empty.  Repeated rows are
    judged alike, and an empty table gives no rows.

    N-grams are cut anew for counting and for scoring: stored, they would take more room than the texts.
    """
    ratios = log_ratios(documents.select("doc_id", "text"), trusted)
    rows = with_grams(with_rules(documents)).drop("text")
    table = F.split(F.lit(",".join(map(repr, ratios))), ",").cast("array<double>")
    total = F.aggregate("grams", F.lit(0.0), lambda s, gram: s + F.get(table, gram.cast("int")))
    score = F.when(F.size("grams") > 0, total / F.size("grams")).otherwise(F.lit(0.0))
    judged = rows.withColumn("score", score).drop("grams").withColumn("kept", ~F.col("base_failed") & (F.col("score") >= least))
    return tables.store(judged, "quality")


def corpus_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of all documents; those labelled as good are the trusted ones."""
    documents = tables.read(spark, folder, "documents").select("doc_id", "text")
    return judge(documents, tables.read(spark, folder, "labels").where("quality = 1").select("doc_id"))
