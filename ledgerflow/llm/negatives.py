"""Hard negatives: rows of other labels that come close to an anchor, but less close than its own kind."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.llm import tables

#: Most vectors in a bucket, buckets for each doubling of the length, and coordinates looked up for an anchor.
BUCKET, PER_DOUBLING, FOCUS = 8192, 4, 3


class Bucket:
    """Vectors of similar length, with a sorted list of their directions' values for every coordinate."""

    def __init__(self, vectors: list[np.ndarray]) -> None:
        size = max(map(len, vectors))
        self.data = np.stack([np.pad(v, (0, size - len(v))) for v in vectors])
        length = np.sqrt((self.data ** 2).sum(1))
        self.longest = length.max()
        unit = self.data / np.maximum(length, 1e-300)[:, None]
        self.rows = np.argsort(unit, axis=0)
        self.values = np.take_along_axis(unit, self.rows, 0)

    def candidates(self, anchor: np.ndarray, norm: float, least: float) -> np.ndarray:
        """Rows that may have an inner product of ``least`` or more with the anchor.

        ``least`` and the longest row give the cosine that is needed, so an angle around the anchor.  It leaves a range of values in
        each coordinate.  The ranges of the anchor's strongest coordinates are read from the sorted lists and intersected.
        """
        everything = np.arange(len(self.data))
        if least <= 0 or not anchor.size:
            return everything
        cosine = least / max(norm * self.longest, 1e-300) - 1e-9
        if cosine > 1:
            return everything[:0]
        focus = np.argsort(-np.abs(anchor), kind="stable")[:FOCUS]
        apart, own = np.arccos(cosine), np.arccos(np.clip(anchor[focus] / norm, -1, 1))
        low, high = np.cos(np.minimum(np.pi, own + apart)) - 1e-9, np.cos(np.maximum(0, own - apart)) + 1e-9
        hits = np.zeros(len(self.data), np.int8)
        for f, a, b in zip(focus, low, high, strict=True):
            start, end = np.searchsorted(self.values[:, f], [a, b])
            hits[self.rows[start:end, f]] += 1
        return everything[hits == len(focus)]

    def products(self, anchor: np.ndarray, norm: float, least: float) -> tuple[np.ndarray, np.ndarray]:
        """Candidates whose inner product is ``least`` or more, and these products."""
        width = self.data.shape[1]
        own = np.pad(anchor[:width], (0, max(0, width - len(anchor))))
        rows = self.candidates(own, norm, least)
        # Copying most rows costs more than multiplying all of them.
        found = (self.data @ own)[rows] if 4 * len(rows) > len(self.data) else self.data[rows] @ own
        return rows[found >= least], found[found >= least]


def _scan(k: int, same_label: bool):
    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Rows come sorted by bucket, the bucket's vectors before the anchors sent there; anchors stream past."""
        now, held, bucket = None, [], None
        for batch in batches:
            for place, part in batch.groupby(["bucket", "part"], sort=False):
                if place != now:
                    now, held, bucket = place, [], None
                vectors, anchors = part[part["bands"].isna()], part[part["bands"].notna()]
                if len(vectors):
                    held.append(vectors[["vec_id", "label", "vector"]])
                if anchors.empty or not held:
                    continue
                if bucket is None:
                    rows = pd.concat(held)
                    ids, labels, bucket = rows["vec_id"].to_numpy(), rows["label"].to_numpy(), Bucket(rows["vector"].tolist())
                out = []
                for a in anchors.itertuples(index=False):
                    rows, scores = bucket.products(a.vector, a.length, a.least)
                    fit = (ids[rows] != a.vec_id) & ((labels[rows] == a.label) == same_label)
                    own, scores = ids[rows[fit]], scores[fit]
                    order = np.lexsort((own, -scores))
                    own, scores = own[order], scores[order]
                    for band in a.bands:
                        best = np.flatnonzero((scores >= band["low"]) & (scores <= band["high"]))[:k]
                        out.append(pd.DataFrame({"anchor_id": a.vec_id, "band": band["band"], "vec_id": own[best], "score": scores[best].astype(np.int64)}))
                if out:
                    yield pd.concat(out)
    return scan


def best_in_bands(anchors: DataFrame, vectors: DataFrame, k: int, same_label: bool) -> DataFrame:
    """For each band of scores that an anchor asks for, the ``k`` vectors with the highest inner product inside.

    ``vectors`` has ``vec_id``, ``label``, ``vector`` and ``length``; ``anchors`` also ``bands``, an array of structs (``band``, ``low``,
    ``high``), both ends included.  Only vectors of the anchor's label count, or only those of other labels.

    Vectors lie in buckets of similar length.  An anchor first visits one bucket of the longest vectors.  The scores found there
    tell what others must reach, and the anchor then goes only to buckets whose lengths allow that.
    """
    group = F.col("label") if same_label else F.lit(0)
    band = F.when(F.col("length") > 0, F.floor(F.log2("length") * PER_DOUBLING)).otherwise(F.lit(-10_000)).alias("width")
    rows = vectors.select("vec_id", "label", "vector", group.alias("group"), band, "length")
    sizes = tables.store(rows.groupBy("group", "width").agg(F.ceil(F.count("*") / BUCKET).alias("parts"), F.max("length").alias("longest"))
                         .withColumn("bucket", F.monotonically_increasing_id()), "buckets")
    rows = (rows.join(sizes.drop("longest"), ["group", "width"])
            .select("bucket", F.pmod(F.xxhash64("vec_id"), F.col("parts")).alias("part"), "vec_id", "label", "vector"))
    asked = anchors.select("vec_id", "label", "vector", "length", "bands", group.alias("group"))
    lowest = F.array_min(F.col("bands.low"))

    def visit(sent: DataFrame) -> DataFrame:
        both = rows.unionByName(sent.select("bucket", "part", "vec_id", "label", "vector", "length", "bands", "least"), allowMissingColumns=True)
        both = both.repartition("bucket", "part").sortWithinPartitions("bucket", "part", F.col("bands").isNotNull())
        return tables.keep(both.mapInPandas(_scan(k, same_label), "anchor_id long, band long, vec_id long, score long"))

    start = sizes.groupBy("group").agg(F.max_by("bucket", "longest").alias("bucket"))
    first = visit(asked.join(start, "group").withColumn("part", F.lit(0).cast("long")).withColumn("least", lowest))
    # A band that is full already needs its k-th score at least, any other its lower end.
    full = (first.groupBy("anchor_id", "band").agg(F.count("*").alias("n"), F.min("score").alias("score")).where(F.col("n") == k)
            .groupBy("anchor_id").agg(F.map_from_entries(F.collect_list(F.struct("band", F.col("score").cast("double")))).alias("full")))
    known = asked.join(full.withColumnRenamed("anchor_id", "vec_id"), "vec_id", "left")
    needs = F.transform("bands", lambda b: F.coalesce(F.try_element_at("full", b["band"]), b["low"]))
    later = (known.withColumn("least", F.array_min(needs)).join(sizes, "group")
             .where(F.col("length") * F.col("longest") * (1 + 1e-9) >= F.col("least"))
             .withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
             .join(start.withColumnRenamed("bucket", "seen"), "group").where((F.col("bucket") != F.col("seen")) | (F.col("part") > 0)))
    best_first = Window.partitionBy("anchor_id", "band").orderBy(F.desc("score"), "vec_id")
    return first.union(visit(later)).withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)


def mine(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95) -> DataFrame:
    """Hard negatives of every anchor and each of its nearest rows of equal label.

    ``vectors`` has ``vec_id``, ``label`` and ``vector`` (whole numbers as doubles; sums must stay below 2^53).  The score of two rows is their inner
    product; missing components of shorter vectors count as zero.  An anchor's ``positives`` best other rows of its label are taken, ties by smaller id.
    For each of them the ``negatives`` best rows of other labels follow whose score is between ``low`` and ``high`` percent of its own.
    Rows without id, label or vector take no part, and of rows that share an id only the smallest does.  Pairs without a negative give no row.
    """
    whole = (vectors.where("vec_id is not null and label is not null and vector is not null")
             .groupBy("vec_id").agg(F.min(F.struct("label", "vector", is_anchor.alias("is_anchor"))).alias("row")).select("vec_id", "row.*"))
    rows = tables.keep(whole.withColumn("length", F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))))
    anchors = rows.where("is_anchor")
    anything = F.array(F.struct(F.lit(0).cast("long").alias("band"), F.lit(float("-inf")).alias("low"), F.lit(float("inf")).alias("high")))
    near = best_in_bands(anchors.withColumn("bands", anything), rows, positives, same_label=True)
    near = tables.keep(near.select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")))
    ends = F.struct(F.col("positive_id").alias("band"), F.ceil(F.col("positive_score") * low / 100).cast("double").alias("low"),
                    F.floor(F.col("positive_score") * high / 100).cast("double").alias("high"))
    wanted = (near.withColumn("ends", ends).where("ends.low <= ends.high").groupBy(F.col("anchor_id").alias("vec_id"))
              .agg(F.collect_list("ends").alias("bands")))
    hard = best_in_bands(anchors.join(wanted, "vec_id"), rows, negatives, same_label=False)
    hard = hard.select("anchor_id", F.col("band").alias("positive_id"), "rank", F.col("vec_id").alias("negative_id"), F.col("score").alias("negative_score"))
    return hard.join(near, ["anchor_id", "positive_id"]).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def corpus_hard_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives of every fiftieth embedding among all others.

    A seventh of the rows gets the next label, as if mislabelled, so that close rows of other labels exist.
    """
    given = tables.read(spark, folder, "embeddings")
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    rows = given.where(finite).select(F.col("vec_id").cast("long").alias("vec_id"), label.alias("label"),
                                      F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("double")).alias("vector"))
    return mine(rows, F.col("vec_id") % 50 == 0)
