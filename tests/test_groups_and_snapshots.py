"""Linked groups and stored snapshots on small hand-made tables."""

import numpy as np

from ledgerflow.operators.groups import linked_groups
from ledgerflow.operators.snapshot import create_snapshot, merge_snapshot, read_snapshot
from tests.dumps import new_folder

ROW = "user string, profile string, log_offset long"


def test_groups_match_a_plain_search(spark):
    rng = np.random.default_rng(1)
    chain = [(f"c{i:02}", f"c{i + 1:02}") for i in range(40)]
    links = [*chain, *[("hub", f"x{i}") for i in range(50)], *[tuple(f"r{x}" for x in rng.integers(0, 60, 2)) for _ in range(40)],
             ("alone", "alone"), ("", "é"), (None, "c01")]
    first = {x: x for pair in links if None not in pair for x in pair}
    for _ in first:
        for a, b in links:
            if a is not None:
                first[a] = first[b] = min(first[a], first[b])
    got = linked_groups(spark.createDataFrame(links, "a string, b string")).collect()
    assert sorted(map(tuple, got)) == sorted(first.items())
    assert linked_groups(spark.createDataFrame([], "a string, b string")).count() == 0


def test_merges_rewrite_only_the_parts_they_touch(spark):
    path = new_folder() + "/snapshot"
    create_snapshot(spark, path, parts=8)
    assert read_snapshot(spark, path, ROW).count() == 0

    def merge(rows):
        return merge_snapshot(spark, path, spark.createDataFrame(rows, ROW), "user", "log_offset")

    assert merge([]) == []
    assert merge([(f"u{i}", "gold", i) for i in range(100)] + [(None, "gold", 1)]) == list(range(8))
    late = [("u5", None, 200), ("u5", "vip", 150), ("u5", "basic", 3)]
    assert len(merge(late)) == 1
    once = sorted(map(str, read_snapshot(spark, path, ROW).collect()))
    assert len(merge(late)) == 1 and sorted(map(str, read_snapshot(spark, path, ROW).collect())) == once
    # Files that no merge names, as one that broke off leaves them, are not read.
    spark.createDataFrame([("u6", "vip", 900)], ROW).write.parquet(f"{path}/rows-broken")
    rows = {r["user"]: (r["profile"], r["log_offset"]) for r in read_snapshot(spark, path, ROW).collect()}
    assert len(rows) == 100 and rows["u5"] == (None, 200) and rows["u6"] == ("gold", 6)
