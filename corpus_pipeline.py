"""From raw documents to packed training sequences.

Documents without a recognisable language and toxic ones are dropped, one document of each group of
near-duplicates stays, and the rest is packed into sequences of 2048 tokens.  Every
stage reads what the one before it wrote, so a lost executor costs at most one stage's work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm import byte_pairs, fingerprints, language, packing, tables, toxicity


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are null or have no letter; the network learns from the documents' own labels.

    Where no label teaches a language, all others stay.
    """
    learned = language.train(docs)
    if learned is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    model = spark.sparkContext.broadcast(learned)
    return docs.where(language.languages(F.col("text"), model)["lang"] != language.UNDETERMINED)


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents in which learned toxic terms occur, in plain or disguised spelling."""
    lexicon = spark.sparkContext.broadcast(toxicity.train(docs, tables.read(spark, folder, "labels")))
    return docs.where(toxicity.toxicity(F.col("text"), lexicon) < 0.3)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of every group: the one with the smallest id, or any if none has an id.

    Rows are told apart by numbers of their own, as ids may be missing or repeated.
    """
    rows = tables.store(docs.select(F.monotonically_increasing_id().alias("row"), F.struct(*docs.columns).alias("doc")), "numbered")
    groups = (fingerprints.near_duplicates(rows.select(F.col("row").alias("doc_id"), "doc.text"), words=3, max_bits=2)
              .select(F.col("doc_id").alias("row"), "component_id"))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")).alias("first")
    kept = rows.select("row", "doc.doc_id").join(groups, "row").groupBy("component_id").agg(first).select("first.row")
    return rows.join(kept, "row", "left_semi").select("doc.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the remaining documents: one row per piece with its sequence and place there."""
    return packing.pack(docs, byte_pairs.load(spark))


STAGES = [
    ("language", keep_known_languages),
    ("toxicity", drop_toxic),
    ("near duplicates", keep_one_of_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table of ``folder``."""
    docs = tables.read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = tables.store(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
