"""Connected components of large graphs by repeated joins."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm import tables

#: Places over which the links of one node are dealt.
SHARES = 64


def _forest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Replace the links seen by one task by links to the smallest node of each group they form."""
    root: dict[int, int] = {}

    def find(x: int) -> int:
        top = x
        while (up := root.get(top, top)) != top:
            top = up
        while x != top:
            root[x], x = top, root.get(x, x)
        return top

    for batch in batches:
        for a, b in zip(batch["a"].tolist(), batch["b"].tolist(), strict=True):
            a, b = find(a), find(b)
            if a != b:
                root[max(a, b)] = min(a, b)
    nodes = list(root)
    for i in range(0, len(nodes), 50_000):
        part = nodes[i:i + 50_000]
        yield pd.DataFrame({"a": [find(x) for x in part], "b": part}, dtype="int64")


def _to_smallest(links: DataFrame) -> DataFrame:
    """Hang every node's larger neighbours, and the node itself, on its smallest neighbour.

    ``links`` are (a, b) with a < b; so are the results.  A node's smallest neighbour
    comes from a partial aggregate and meets the node's links in up to ``SHARES`` places, so a node with very many links
    is no single task's work.  Each node goes only where it has links, so this never adds more rows than there are links.
    """
    both = links.union(links.select("b", "a")).toDF("node", "other").withColumn("share", F.pmod(F.xxhash64("other"), F.lit(SHARES)))
    smallest = (both.groupBy("node").agg(F.min("other").alias("low"), F.collect_set("share").alias("shares"))
                .select("node", F.least("node", "low").alias("low"), F.explode("shares").alias("share")))
    hung = both.join(smallest, ["node", "share"]).select(F.col("low").alias("a"), F.explode(F.array("other", "node")).alias("b"))
    return hung.where("a < b").distinct()


def components(links: DataFrame) -> DataFrame:
    """For every node that has a link, the smallest node it can reach: ``node``, ``component``.

    ``links`` has the columns a and b (64-bit ids); directions, repeats and links of a node to itself
    do not matter.  Each round first contracts the links within every task and then hangs nodes on
    their smallest neighbours, until nothing changes; rounds grow with the logarithm of the longest path.
    """
    now = tables.keep(links.where("a <> b").select("a", "b").mapInPandas(_forest, "a long, b long").where("a < b"))
    state = None
    while True:
        now = tables.keep(_to_smallest(now))
        seen = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == state:
            return now.select(F.col("b").alias("node"), F.col("a").alias("component")).union(
                now.select("a", "a").distinct())
        state = seen
