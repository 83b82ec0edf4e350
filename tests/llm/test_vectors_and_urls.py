"""Vector and URL operators against brute force, on small made-up rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerflow.llm import urls, vectors
from ledgerflow.llm.components import components

NAN, INF = float("nan"), float("inf")
SCHEMA = "vec_id long, embedding array<float>, label int, vector string"


@pytest.fixture(scope="module")
def data():
    """Clusters of near copies, exact copies, and odd vectors."""
    rng = np.random.default_rng(1)
    centres = rng.normal(0, 1, (12, 8))
    rows = [(i, (centres[i % 12] + rng.normal(0, 0.12, 8)).astype(np.float32).tolist(), i % 3) for i in range(300)]
    rows += [(300 + i, rows[5][1], 2) for i in range(40)]
    odd = [None, [], [0.0] * 8, [NAN] + [1.0] * 7, [INF] * 8, [None] + [1.0] * 7]
    return rows + [(400 + i, v, 1) for i, v in enumerate(odd)] + [(500, rows[0][1], None)]


def test_search_matches_all_products(spark, data):
    df = spark.createDataFrame([(*r, "x") for r in data], SCHEMA).where(vectors.usable(F.col("embedding")))
    whole = df.select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024)).alias("vector"))
    got = {}
    for r in vectors.search(whole, F.col("vec_id") % 20 == 0, k=7).orderBy("rank").collect():
        got.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    fine = {i: np.pad(np.floor(1024 * np.array(v, float)), (0, 8 - len(v))).astype(int) for i, v, _ in data
            if v is not None and all(x is not None and np.isfinite(x) for x in v)}
    for q in (i for i in fine if i % 20 == 0):
        assert got[q] == sorted(((i, int(fine[q] @ v)) for i, v in fine.items() if i != q), key=lambda x: (-x[1], x[0]))[:7]
    assert vectors.search(whole.limit(0), F.lit(True)).count() == 0


def test_search_over_many_blocks_of_uneven_length(spark, monkeypatch):
    # Small blocks on the driver's side give many buckets of lengths, and several parts and chunks in each.
    monkeypatch.setattr(vectors, "BLOCK", 500)
    monkeypatch.setattr(vectors, "QUERIES", 30)
    sent = []
    whole = vectors._search_blocks
    monkeypatch.setattr(vectors, "_search_blocks", lambda queries, rows, k: sent.append((queries.count(), rows.count())) or whole(queries, rows, k))
    rng = np.random.default_rng(4)
    data = np.round(rng.normal(0, 1, (12_000, 16)) * rng.lognormal(4, 1.2, (12_000, 1))).astype(np.int64)
    data[:3], data[50:60] = 0, data[100]
    rows = [(i, v.tolist()) for i, v in enumerate(data)] + [(20_000, None), (20_100, [None, 1]), (None, [1, 2])]
    df = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    got = {}
    for r in vectors.search(df, F.col("vec_id") % 100 == 0).orderBy("rank").collect():
        got.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    scores = data[::100] @ data.T
    for q, own in zip(range(0, 12_000, 100), scores, strict=True):
        own[q] = -2 ** 62
        best = np.lexsort((np.arange(len(own)), -own))[:10]
        assert got[q] == [(int(i), int(own[i])) for i in best]
    assert len(got) == 120
    # All queries with all 24 blocks would be 2,880.
    assert sum(queries for queries, _ in sent) < 1500


def test_search_counts_repeated_rows_once(spark):
    rows = [(i, [i, 1]) for i in range(20)]
    df = spark.createDataFrame(rows + rows[:3], "vec_id long, vector array<long>")
    got = vectors.search(df, F.col("vec_id") == 2, k=18).orderBy("rank").collect()
    assert [r["vec_id"] for r in got] == [i for i in range(19, 0, -1) if i != 2]


def test_groups_match_all_cosines(spark, data, monkeypatch):
    monkeypatch.setattr(vectors, "TILE", 16)
    monkeypatch.setattr(vectors, "FIRST_DIMENSIONS", 2)
    df = spark.createDataFrame([(*r, "x") for r in data], SCHEMA)
    got = {r["vec_id"]: r for r in vectors.near_duplicates(df, 0.93).collect()}
    fine = {i: (np.array(v, float), l) for i, v, l in data
            if v and l is not None and all(x is not None and np.isfinite(x) for x in v) and any(v)}
    top = {i: i for i, _, _ in data}
    links = {i: [j for j, (w, m) in fine.items() if j != i and l == m and v @ w / np.linalg.norm(v) / np.linalg.norm(w) >= 0.93] for i, (v, l) in fine.items()}
    for _ in range(len(top)):
        new = {i: min([top[i], *(top[j] for j in links.get(i, []))]) for i in top}
        if new == top:
            break
        top = new
    assert {i: (r["n_links"], r["component_id"], r["kept"]) for i, r in got.items()} == {i: (len(links.get(i, [])), top[i], top[i] == i) for i in top}
    assert vectors.near_duplicates(df.limit(0)).count() == 0


def test_groups_of_many_dimensions_in_divided_tiles(spark, monkeypatch):
    monkeypatch.setattr(vectors, "TILE", 40)
    rng = np.random.default_rng(6)
    centres = rng.normal(0, 1, (60, 24)) * np.linspace(3, 0.3, 24)
    data = centres[rng.integers(0, 60, 1500)] + rng.normal(0, 0.25, (1500, 24))
    df = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(data)], "vec_id long, embedding array<double>, label int")
    unit = data / np.linalg.norm(data, axis=1)[:, None]
    near = unit @ unit.T >= 0.93
    top = np.arange(1500)
    while (new := np.where(near, top, 1500).min(1)).tolist() != top.tolist():
        top = new
    got = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in vectors.near_duplicates(df).collect()}
    assert got == {i: (int(near[i].sum()) - 1, int(top[i])) for i in range(1500)}
    assert near.sum() > 10_000


def test_components_of_a_long_path_and_a_star(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 160)] + [(7, 7), (59, 58)]
    got = dict(map(tuple, components(spark.createDataFrame(links, "a long, b long").repartition(5)).collect()))
    assert got == {i: 0 for i in range(61)} | {i: 100 for i in range(100, 160)}


def test_rare_folders_have_statistics_too(spark):
    labelled = spark.range(1200).selectExpr("'org' as suffix", "concat('/', id) as folder", "1.0D as label")
    assert urls._with_statistics(labelled, labelled).where("folder_blocked > 0.6 and suffix_blocked > 0.6").count() == 1200


def test_urls_follow_rules_or_learned_verdicts(spark):
    made = [f"https://site{i}.example.{s}/{l}/{i}" for i in range(30) for s in ("org", "com", "net") for l in ("de", "fr", "es")]
    odd = [None, "", "no address", "http://", "HTTP://WWW.Example.ORG/es/1?x=/fr/", "http://org", "http://notorg/de/", "a://b.com/de/x#y"]
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate([*odd, *made])], "page_id long, url string, label string")
    rows = {r["page_id"]: r for r in urls.judge(pages).collect()}
    assert [tuple(rows[i])[1:4] for i in range(8)] == [
        ("", "", None), ("", "", None), ("", "", None), ("", "", None), ("www.example.org", "/es/1", "example.org/es/"), ("org", "", None),
        ("notorg", "/de/", None), ("b.com", "/de/x", "com/de/")]
    assert rows[4]["verdict"] == rows[7]["verdict"] == "block" and {r["verdict"] for r in rows.values()} == {"allow", "block"}
    learned = [rows[8 + i]["verdict"] for i, u in enumerate(made) if ".net/de/" in u]
    assert learned.count("block") > len(learned) / 2
    assert {r["verdict"] for r in urls.judge(pages.where("page_id < 4")).collect()} == {"allow"} and urls.judge(pages.limit(0)).count() == 0


def test_urls_do_not_learn_from_their_own_label(spark):
    # Made-up URLs, each in a folder of its own. Digits in its name go with the verdict of nine in ten.
    rng = np.random.default_rng(8)
    rows = []
    for i in range(4000):
        host = "xyzz"[i % 4]
        digits = rng.random() < {"x": 0.1, "y": 0.9}.get(host, 0.5)
        name = "".join(rng.choice(list("0123456789" if digits else "abcdefghij"), 8))
        rows.append((i, f"http://{host}.example/{name}/page", bool(digits)))
    pages = spark.createDataFrame(rows, "page_id long, url string, digits boolean")
    judged = urls.judge(pages, {"x.example/": "allow", "y.example/": "block"}).where("rule is null").join(pages, "page_id")
    assert judged.where("(verdict = 'block') = digits").count() >= 0.85 * judged.count() > 0
