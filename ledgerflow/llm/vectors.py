"""Exact search and near-duplicate groups over embedding vectors."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.llm import tables
from ledgerflow.llm.components import components

#: Search: vectors and queries that meet in one task, and vectors of similar length that are pruned together.
BLOCK, QUERIES, BUCKET = 8192, 1024, 512
#: Lengths are told apart in steps of this ratio, which gives at most some 2,300 steps for 64-bit components.
LENGTH_STEP = 1.02
#: Above this cosine, vectors are pruned by a coordinate, below it by their length.
COORDINATE_FROM = 0.3
#: Near-duplicates: most vectors in a tile, principal axes that may divide tiles, a tile's width along them.
TILE, AXES, WIDTH = 2048, 4, 0.1
#: Dimensions added up before the first pairs are dropped.
FIRST_DIMENSIONS = 12


def usable(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))), F.lit(False))


# Search

def _search_block(k: int):
    def search(queries: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        """Best ``k`` of one block for each query, leaving out scores below the query's ``least``.

        Vectors are taken longest first, a bucket at a time.  The query's k-th best score so far, here or in
        another block, gives the cosine that a bucket's vectors must reach: over 1 ends the search; a
        high one bounds the query's strongest coordinate, a low one only the length.
        """
        size = max(queries["vector"].map(len).max(), rows["vector"].map(len).max())

        def matrix(vectors: pd.Series) -> np.ndarray:
            return np.stack([np.pad(v, (0, size - len(v))) for v in vectors]).astype(np.int64)

        data, ids = matrix(rows["vector"]), rows["vec_id"].to_numpy()
        length = np.sqrt((data.astype(float) ** 2).sum(1))
        order = np.argsort(-length, kind="stable")
        data, ids, length = data[order], ids[order], length[order]
        unit = data / np.maximum(length, 1e-300)[:, None]
        out = []
        for query, q, least in zip(queries["query_id"], matrix(queries["vector"]), queries["least"], strict=True):
            norm = np.sqrt((q.astype(float) ** 2).sum())
            strongest = int(np.abs(q).argmax()) if size else 0
            best_ids, best = np.empty(0, np.int64), np.empty(0, np.int64)
            for start in range(0, len(ids), BUCKET):
                part = slice(start, start + BUCKET)
                rows_ = np.arange(start, min(start + BUCKET, len(ids)))
                reach = max(best[-1] if len(best) == k else -np.inf, -np.inf if pd.isna(least) else least)
                if reach > -np.inf and norm > 0 and length[start] > 0:
                    cosine = reach / (norm * length[start]) - 1e-9
                    if cosine > 1:
                        break
                    if cosine > COORDINATE_FROM:
                        apart, own = np.arccos(cosine), np.arccos(np.clip(q[strongest] / norm, -1, 1))
                        low, high = np.cos(min(np.pi, own + apart)) - 1e-9, np.cos(max(0.0, own - apart)) + 1e-9
                        rows_ = rows_[(unit[part, strongest] >= low) & (unit[part, strongest] <= high)]
                    else:
                        rows_ = rows_[length[part] * norm >= reach * (1 - 1e-9)]
                rows_ = rows_[ids[rows_] != query]
                best_ids, best = np.concatenate([best_ids, ids[rows_]]), np.concatenate([best, data[rows_] @ q])
                top = np.lexsort((best_ids, -best))[:k]
                best_ids, best = best_ids[top], best[top]
            out.append(pd.DataFrame({"query_id": query, "vec_id": best_ids, "score": best}))
        return pd.concat(out)
    return search


def _length_buckets(steps: dict[int, int]) -> list[dict]:
    """Neighbouring length steps joined into buckets of at least ``BLOCK`` vectors, longest first."""
    buckets: list[dict] = []
    for step in sorted(steps, reverse=True):
        if not buckets or buckets[-1]["vectors"] >= BLOCK:
            buckets.append({"vectors": 0, "below": LENGTH_STEP ** (step + 1)})
        buckets[-1]["vectors"] += steps[step]
        buckets[-1]["lowest"] = step
    return buckets


def _numbers(values: list, kind: str) -> Column:
    return F.array(*[F.lit(v) for v in values]).cast(f"array<{kind}>")


def _search_blocks(queries: DataFrame, rows: DataFrame, k: int) -> DataFrame:
    """The ``k`` best of every block for the queries sent there."""
    def one_block(own: pd.DataFrame, data: pd.DataFrame) -> pd.DataFrame:
        if own.empty or data.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        return _search_block(k)(own, data)

    block = ["bucket", "part", "chunk"]
    return tables.keep(queries.groupBy(*block).cogroup(rows.groupBy(*block)).applyInPandas(one_block, "query_id long, vec_id long, score long"))


def search(vectors: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """The ``k`` vectors with the largest integer inner product for every query, its own row excepted.

    ``vectors`` has ``vec_id`` and ``vector`` (whole numbers; sums must fit 64 bits).  Equal scores rank by smaller id;
    missing components of shorter vectors count as zero.  Repeated rows count once, and so does a query's id.  Rows with a null id,
    vector or component take no part.

    Vectors are grouped by length.  Every query first meets a block of the longest ones.  A product is at most the product of both
    lengths, so the query's k-th best score there tells which shorter vectors can still matter, and only their blocks get the query.
    Within a bucket of lengths, vectors are dealt into blocks by hash, so no length or value gathers in one task.
    """
    fit = F.col("vec_id").isNotNull() & F.coalesce(F.forall("vector", lambda x: x.isNotNull()), F.lit(False))
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double")))
    step = F.floor(F.log(F.greatest("length", F.lit(1.0))) / float(np.log(LENGTH_STEP))).cast("int")
    vectors = tables.keep(vectors.where(fit).select("vec_id", "vector", is_query.alias("is_query")).distinct()
                          .withColumn("length", length).withColumn("step", step))
    buckets = _length_buckets({r["step"]: r["count"] for r in vectors.groupBy("step").count().collect()})
    parts = [-(-b["vectors"] // BLOCK) for b in buckets] or [1]
    bucket = F.size(F.filter(_numbers([b["lowest"] for b in buckets], "int"), lambda low: low > F.col("step")))
    rows = (vectors.select("vec_id", "vector", bucket.alias("bucket"))
            .withColumn("part", F.pmod(F.xxhash64("vec_id"), F.get(_numbers(parts, "long"), F.col("bucket")))))
    queries = vectors.where("is_query").groupBy(F.col("vec_id").alias("query_id")).agg(F.min(F.struct("vector", "length")).alias("_q")).select("query_id", "_q.*")

    def dealt(chunks: Column) -> Column:
        return F.pmod(F.xxhash64("query_id", F.lit(1)), chunks)

    longest = (F.col("bucket") == 0) & (F.col("part") == 0)
    chunks = F.lit(-(-queries.count() // QUERIES) or 1).cast("long")
    first = _search_blocks(
        queries.select("query_id", "vector", F.lit(None).cast("double").alias("least"), F.lit(0).alias("bucket"), F.lit(0).cast("long").alias("part"), dealt(chunks).alias("chunk")),
        rows.where(longest).withColumn("chunk", F.explode(F.sequence(F.lit(0).cast("long"), chunks - 1))), k)

    least = first.groupBy("query_id").agg(F.when(F.count("*") >= k, F.min("score")).cast("double").alias("least"))
    in_reach = F.filter(_numbers([b["below"] for b in buckets], "double"),
                        lambda below: F.col("least").isNull() | (below * F.col("length") * (1 + 1e-9) >= F.col("least")))
    queries = tables.keep(queries.join(least, "query_id", "left").withColumn("reach", F.size(in_reach)))
    reaching = {r["reach"]: r["count"] for r in queries.groupBy("reach").count().collect()}
    sent = [-(-sum(n for reach, n in reaching.items() if reach > i) // QUERIES) for i in range(len(parts))]
    per_bucket = F.get(_numbers(sent, "long"), F.col("bucket"))
    others = (queries.where("reach > 0").withColumn("bucket", F.explode(F.sequence(F.lit(0), F.col("reach") - 1)))
              .withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.get(_numbers(parts, "long"), F.col("bucket")) - 1)))
              .where(~longest).select("query_id", "vector", "least", "bucket", "part", dealt(per_bucket).alias("chunk")))
    rest = _search_blocks(others, rows.where(~longest & (per_bucket > 0)).withColumn("chunk", F.explode(F.sequence(F.lit(0).cast("long"), per_bucket - 1))), k)

    best_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (first.union(rest).withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def corpus_search(spark: SparkSession, folder: str) -> DataFrame:
    """Ten best matches among all embeddings for every hundredth one."""
    vectors = tables.read(spark, folder, "embeddings").where(usable(F.col("embedding")))
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024))
    return search(vectors.select(F.col("vec_id").cast("long").alias("vec_id"), scaled.alias("vector")), F.col("vec_id") % 100 == 0)


# Near-duplicates

def _principal(vectors: DataFrame) -> dict[int, np.ndarray]:
    """For each vector size, the principal axes of the unit vectors, strongest first."""
    def moments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for size, own in batch["vector"].groupby(batch["vector"].map(len)):
                data = np.stack(own)
                sums[size] = sums.get(size, 0) + data.T @ data
        for size, total in sums.items():
            yield pd.DataFrame({"size": size, "slot": np.arange(size * size), "value": total.ravel()})

    sums = vectors.select("vector").mapInPandas(moments, "size int, slot int, value double").groupBy("size", "slot").agg(F.sum("value").alias("value"))
    axes = {}
    for size, own in sums.toPandas().groupby("size"):
        total = own.sort_values("slot")["value"].to_numpy().reshape(size, size)
        axes[int(size)] = np.linalg.eigh((total + total.T) / 2)[1][:, ::-1]
    return axes


def linked(a: np.ndarray, b: np.ndarray, axes: np.ndarray, least: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers of pairs of unit vectors with a cosine of at least ``least``.

    Products are summed from the strongest axis on.  What the remaining axes can add is at most the
    product of the vectors' remaining lengths; pairs that can't reach ``least`` any more are dropped.
    """
    x, y, size = a @ axes, b @ axes, axes.shape[1]
    rest_x, rest_y = (np.sqrt(np.maximum(np.cumsum((z ** 2)[:, ::-1], 1)[:, ::-1], 0)) for z in (x, y))
    for start in range(0, len(a), 256):
        rows, cut = slice(start, start + 256), min(FIRST_DIMENSIONS, size)
        sums = x[rows, :cut] @ y[:, :cut].T
        bound = np.outer(rest_x[rows, cut], rest_y[:, cut]) if cut < size else 0
        i, j = np.nonzero(sums + bound >= least - 1e-9)
        sums = sums[i, j]
        while cut < size and len(i):
            new = min(2 * cut, size)
            sums += np.einsum("ij,ij->i", x[start + i, cut:new], y[j, cut:new])
            cut = new
            open_ = sums + (rest_x[start + i, cut] * rest_y[j, cut] if cut < size else 0) >= least - 1e-9
            i, j, sums = i[open_], j[open_], sums[open_]
        exact = np.einsum("ij,ij->i", a[start + i], b[j]) >= least
        yield start + i[exact], j[exact]


def _compare(axes, least: float):
    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        """Link counts and a spanning forest of one pair of tiles, or of one tile with itself."""
        first, second = (rows[rows["side"] == s] for s in (0, 1))
        second = second if len(second) else first
        same = second is first
        if first.empty:
            return pd.DataFrame({"a": [], "b": [], "links": []}, dtype="int64")
        size = len(first["vector"].iloc[0])
        left, right = np.stack(first["vector"]), np.stack(second["vector"])
        ids = np.concatenate([first["node"], [] if same else second["node"]]).astype(np.int64)
        copies = np.concatenate([first["copies"], [] if same else second["copies"]]).astype(np.int64)
        links, root, shift = np.zeros(len(ids), np.int64), np.arange(len(ids)), 0 if same else len(first)
        for i, j in linked(left, right, axes.value[size], least):
            j = j + shift
            i, j = i[i != j], j[i != j]
            np.add.at(links, i, copies[j])
            if not same:
                np.add.at(links, j, copies[i])
            for row, own in zip(*_runs(i, j), strict=True):
                tops = np.unique(np.append(root[own], root[row]))
                if len(tops) > 1:
                    root[np.isin(root, tops)] = tops[0]
        hit = links > 0
        smallest = pd.Series(ids).groupby(root).transform("min").to_numpy()
        return pd.DataFrame({"a": smallest[hit], "b": ids[hit], "links": links[hit]})
    return compare


def _runs(i: np.ndarray, j: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """The distinct values of sorted ``i`` with the ``j`` that go with each."""
    rows, starts = np.unique(i, return_index=True)
    return rows, np.split(j, starts[1:]) if len(rows) else []


def near_duplicates(vectors: DataFrame, least: float = 0.93) -> DataFrame:
    """Link vectors of equal label whose cosine is at least ``least``, and group what is linked.

    Returns for every row ``vec_id``, ``n_links`` (other vectors linked directly), ``component_id`` (the smallest id that
    links lead to) and ``kept``.  Equal vectors are compared once, whatever their number.  Vectors that are null, zero or not
    finite, and those without a label, link with nothing; neither do vectors of different sizes.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").alias("label"),
                          F.transform("embedding", lambda x: x.cast("double") + 0.0).alias("raw"))
    square = F.aggregate("raw", F.lit(0.0), lambda s, x: s + x * x)
    fit = F.when(F.col("label").isNotNull() & F.col("vec_id").isNotNull() & usable(F.col("raw")), F.col("raw"))
    rows = tables.keep(rows.withColumn("raw", fit).withColumn("raw", F.when(square > 0, F.col("raw"))))
    distinct = rows.where("raw is not null").groupBy("label", "raw").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
    distinct = tables.keep(distinct.withColumn("vector", F.transform("raw", lambda x: x / F.sqrt(square))))
    axes = vectors.sparkSession.sparkContext.broadcast(_principal(distinct))

    @F.pandas_udf("array<int>")
    def place(batch: pd.Series) -> pd.Series:
        return pd.Series([np.floor(v @ axes.value[len(v)][:, :AXES] / WIDTH).astype(np.int32) for v in batch], index=batch.index)

    placed = distinct.select("label", F.size("vector").alias("size"), "node", "copies", "vector", place("vector").alias("spot"))
    # A cell is divided along one more axis as long as it holds more than a tile; what is still too full is dealt by hash.
    spots, cell = placed.groupBy("label", "size", "spot").agg(F.count("*").alias("vectors")), F.col("spot")
    own = F.sum("vectors").over(Window.partitionBy("label", "size", "spot"))
    for depth in range(AXES - 1, 0, -1):
        wider = F.slice("spot", 1, depth)
        together = F.sum("vectors").over(Window.partitionBy("label", "size", wider))
        cell, own = F.when(together <= TILE, wider).otherwise(cell), F.when(together <= TILE, together).otherwise(own)
    spots = tables.keep(spots.select("label", "size", "spot", cell.alias("cell"), F.ceil(own / TILE).alias("parts")))
    cells = tables.keep(spots.groupBy("label", "size", "cell").agg(F.max("parts").alias("parts")).withColumn("number", F.monotonically_increasing_id()))
    tiles = (cells.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
             .select("label", "size", "cell", F.struct("number", "part").alias("tile")))
    # Unit vectors with this cosine are at most this far apart, so tiles with a wider gap between them need no comparison.
    other = tiles.select("label", "size", F.col("cell").alias("cell2"), F.col("tile").alias("tile2"))
    gaps = F.zip_with("cell", "cell2", lambda x, y: F.coalesce(F.greatest(F.abs(x - y) - 1, F.lit(0)), F.lit(0)) * WIDTH)
    pairs = (tiles.join(other, ["label", "size"]).where(F.col("tile") <= F.col("tile2"))
             .where(F.aggregate(gaps, F.lit(0.0), lambda s, x: s + x * x) <= 2 * (1 - least) + 1e-9).select(F.struct("tile", "tile2").alias("pair")))
    sides = (pairs.select("pair", F.lit(0).alias("side"), F.col("pair.tile").alias("tile"))
             .union(pairs.where("pair.tile <> pair.tile2").select("pair", F.lit(1), "pair.tile2")))
    numbered = spots.join(cells.drop("parts"), ["label", "size", "cell"]).select("label", "size", "spot", "number", "parts")
    dealt = (placed.join(numbered, ["label", "size", "spot"])
             .withColumn("tile", F.struct("number", F.pmod(F.xxhash64("node"), F.col("parts")).alias("part")))
             .join(sides, "tile").select("pair", "side", "node", "copies", "vector"))
    found = tables.keep(dealt.groupBy("pair").applyInPandas(_compare(axes, least), "a long, b long, links long"))
    groups = components(found.select("a", "b"))
    counted = (distinct.select("label", "raw", "node", "copies").join(found.groupBy(F.col("b").alias("node")).agg(F.sum("links").alias("links")), "node", "left")
               .join(groups, "node", "left").select("label", "raw", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                                                    F.coalesce("component", "node").alias("component_id")))
    return (rows.where("raw is not null").join(counted, ["label", "raw"]).select("vec_id", "n_links", "component_id")
            .union(rows.where("raw is null").select("vec_id", F.lit(0).cast("long"), "vec_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))


def corpus_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the whole embeddings table."""
    return near_duplicates(tables.read(spark, folder, "embeddings"))
