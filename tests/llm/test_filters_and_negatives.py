"""Filter audit, quality rules and hard negatives against plain Python, on small made-up rows."""

import re
from collections import Counter
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerflow.llm import filter_audit, negatives, quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def texts():
    """Invented texts that meet every rule and every exception."""
    rng = np.random.default_rng(3)
    plain = [f"w{i}" for i in range(400)]
    made = [" ".join(rng.choice(plain, n)) for n in (0, 1, 2, 49, 50, 51, 80, 200, 3000)]
    made += [" ".join(plain[:60]), "same words here " * 30, "A" * 10 + " " + " ".join(plain[:70]), " ".join(plain[:55]) + " $ | *",
             "line one\nline one\n\n \nline one \nline two", " x\u0085y \x1cz\t\x0bq", "größe ÄÖ " * 20, "a a a a", " a b c a b c ", None, "", None]
    return made + made[3:12] + [made[9]] * 5


def _words(text):
    return WORD.findall(text or "")


def test_rules_match_plain_counts(spark, texts):
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, score string")
    got = {r["doc_id"]: r for r in quality.with_rules(df).collect()}
    for i, text in enumerate(texts):
        words, lines = _words(text), [x for x in (text or "").split("\n") if WORD.search(x)]
        windows = Counter(zip(words, words[1:], words[2:]))
        again = {j + k for j in range(len(words) - 2) if windows[tuple(words[j:j + 3])] > 1 for k in range(3)}
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(again))
        assert tuple(got[i][c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")) == want
        assert got[i]["base_failed"] == (want[0] < 50 or 100 * want[4] > 50 * want[0])


def test_texts_unlike_trusted_ones_are_not_kept(spark):
    # Made-up corpus: two thirds ordinary texts, a third cluttered with signs; some of both have no label.
    rng = np.random.default_rng(5)
    plain = [f"{a}{b}" for a in "abcdefgh" for b in ("la", "mo", "ri", "tu", "ven")]
    rows = [(i, " ".join(w + ("!!" if i % 3 == 0 else "") for w in rng.choice(plain, 300))) for i in range(300)]
    df = spark.createDataFrame([*rows, (1000, None), (1001, "")], "doc_id long, text string")
    trusted = spark.createDataFrame([(i,) for i in range(150) if i % 3], "doc_id long")
    got = {r["doc_id"]: r["kept"] for r in quality.judge(df, trusted).collect()}
    assert got == {i: i % 3 > 0 for i in range(300)} | {1000: False, 1001: False}
    # Without trusted texts only the rules decide.
    assert quality.judge(df, trusted.limit(0)).where("kept").count() == quality.with_rules(df).where("not base_failed").count()
    assert quality.judge(df.limit(0), trusted).count() == 0


@pytest.mark.parametrize("few_hashes", [False, True])
def test_words_keep_one_number_in_all_shards(spark, texts, monkeypatch, few_hashes):
    if few_hashes:
        monkeypatch.setattr(filter_audit, "word_hash", lambda w: F.pmod(F.xxhash64(w), F.lit(50)) + filter_audit.RESERVED)
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string").repartition(4)
    number = {}
    for shard in filter_audit.term_matrix(df).collect():
        for i, row in enumerate(shard["rows"]):
            own = slice(shard["starts"][i], shard["starts"][i + 1])
            counts = Counter(_words(texts[row["doc_id"]]))
            assert sorted(shard["counts"][own]) == sorted(counts.values()) and len(set(shard["columns"][own])) == len(counts)
            for column, n in zip(shard["columns"][own], shard["counts"][own], strict=True):
                candidates = {w for w, m in counts.items() if m == n}
                number[column] = number.get(column, candidates) & candidates
                assert number[column]


def test_audit_matches_all_orders_applied_in_turn(spark, texts):
    source = [("web", "books", None)[i % 3] for i in range(len(texts))]
    df = spark.createDataFrame([(i, t, s, "x") for i, (t, s) in enumerate(zip(texts, source, strict=True))],
                               "doc_id long, text string, source string, mask string")
    labels = {i: (i % 2, i % 5 == 0) for i in range(0, len(texts), 3)}
    given = spark.createDataFrame([(i, q, int(t)) for i, (q, t) in labels.items()], "doc_id long, quality int, toxic int")
    got = {(r["part"], r["filter_order"], r["step"]): r for r in filter_audit.audit(df, given).collect()}
    fails = {}
    for i, text in enumerate(texts):
        words, text = _words(text), text or ""
        fails[i] = {"A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
                    "D": bool(re.search(r"[#$%&*|]", text)), "E": text in [t or "" for t in texts[:i]]}
    assert len(got) == 3 * 600
    for part in ("web", "books", ""):
        docs, total = [i for i, s in enumerate(source) if (s or "") == part], Counter()
        for order in permutations("ABCDE"):
            left = docs
            for step, name in enumerate(order, 1):
                row = got[part, "".join(order), step]
                removed = [i for i in left if fails[i][name]]
                assert row["redundant"] == sum(fails[i][name] for i in docs if i not in left)
                left = [i for i in left if not fails[i][name]]
                total[name] += len(removed)
                assert (row["kept"], row["removed"]) == (len(left), len(removed))
                assert row["unique_fails"] == sum(fails[i][name] and sum(fails[i].values()) == 1 for i in docs)
                assert (row["good_lost"], row["toxic_lost"]) == tuple(sum(bool(labels.get(i, (0, 0))[k]) for i in removed) for k in (0, 1))
        assert all(r["shapley"] == total[r["filter_order"][r["step"] - 1]] for (p, _, _), r in got.items() if p == part)
    assert filter_audit.audit(df.limit(0), given).count() == 0


@pytest.mark.parametrize("bucket", [8192, 16])
def test_hard_negatives_match_all_products(spark, monkeypatch, bucket):
    monkeypatch.setattr(negatives, "BUCKET", bucket)
    rng = np.random.default_rng(2)
    centres = rng.normal(0, 200, (6, 20))
    data = np.floor(centres[np.arange(400) % 6] * rng.uniform(0.2, 3, (400, 1)) + rng.normal(0, 60, (400, 20)))
    data[50:60], data[70] = data[49], 0
    labels = np.where(np.arange(400) % 7 == 0, 9, np.arange(400) % 3)
    rows = [(i, int(labels[i]), data[i].tolist(), "x") for i in range(400)]
    odd = [(500, None, [1.0] * 20, "x"), (501, 1, None, "x"), (None, 1, [1.0] * 20, "x"), rows[0], rows[4]]
    df = spark.createDataFrame(rows + odd, "vec_id long, label int, vector array<double>, length string")
    want, products = [], (data @ data.T).astype(int)
    for a in range(0, 400, 20):
        best = [int(i) for i in np.lexsort((np.arange(400), -products[a])) if i != a]
        for p in [i for i in best if labels[i] == labels[a]][:5]:
            own = products[a, p]
            fit = [i for i in best if labels[i] != labels[a] and 50 * own <= 100 * products[a, i] <= 95 * own][:3]
            want += [(a, p, r, n, own, products[a, n]) for r, n in enumerate(fit, 1)]
    got = negatives.mine(df, F.col("vec_id") % 20 == 0)
    assert sorted(map(tuple, got.collect())) == sorted(want) and want
    assert negatives.mine(df.limit(0), F.lit(True)).count() == 0


def test_coordinate_ranges_leave_out_only_rows_that_cannot_reach_the_score():
    rng = np.random.default_rng(4)
    data = rng.normal(0, 1, (2000, 16))
    data = np.concatenate([data, data[:50] + rng.normal(0, 0.05, (50, 16))])
    data *= rng.uniform(0.95, 1, (2050, 1)) / np.linalg.norm(data, axis=1)[:, None]
    bucket = negatives.Bucket(list(data))
    for anchor in data[:50]:
        norm = np.linalg.norm(anchor)
        reached = np.flatnonzero(data @ anchor >= 0.9 * norm * bucket.longest)
        rows = bucket.candidates(anchor, norm, 0.9 * norm * bucket.longest)
        assert len(reached) > 0 and set(reached) <= set(rows) and len(rows) < 1000
