"""Text operators on small made-up documents, odd ones included."""

import collections
import hashlib
import itertools
import math
import os
import textwrap
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerflow.llm import byte_pairs, fingerprints, language, licences, packing, text_model, toxicity

SCHEMA = "doc_id long, text string, lang string, ids string, words int"
VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
ODD = [None, "", " ", "\n\n", "a", "don't  stop\r\n\tnow ...", "naïve café 日本語 😀", "<|endoftext|> x<|endoftext|>", "x" * 3000,
       "a, b. c,d.. e", "\0 \u00a0z", "12,5 ½ ²", "same words again and again", "same words again and again"]


@pytest.fixture(scope="module")
def odd(spark):
    """Documents with columns whose names the operators also use."""
    return spark.createDataFrame([(i, t, None, "x", 1) for i, t in enumerate(ODD)], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def vocabulary(spark):
    return byte_pairs.load(spark)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(VOCABULARY)


def test_byte_pairs_match_the_library(spark, odd, empty, vocabulary, tokenizer):
    for r in byte_pairs.round_trip_digests(odd, vocabulary).collect():
        ids = tokenizer.encode(ODD[r["doc_id"]] or "", add_special_tokens=False).ids
        text = tokenizer.decode(ids, skip_special_tokens=False)
        assert (r["n_tokens"], r["ids_sha256"], r["decoded_sha256"]) == (
            len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest(), hashlib.sha256(text.encode()).hexdigest())
    ids = odd.select("text", byte_pairs.encoded(F.col("text"), vocabulary).alias("own"))
    assert ids.where(byte_pairs.decoded(F.col("own"), vocabulary) != F.coalesce("text", F.lit(""))).count() == 0
    assert byte_pairs.round_trip_digests(empty, vocabulary).count() == 0


def test_random_texts_encode_like_the_library(tokenizer):
    rng = np.random.default_rng(2)
    parts = np.array(["the", "ing", " ", "  ", "\n", "'s", ".", ",", "é", "12", "==", "aaaa", "\u3000", "un", "able"])
    texts = ["".join(rng.choice(parts, rng.integers(0, 40))) for _ in range(1500)]
    own = byte_pairs.Encoder(byte_pairs.Vocabulary(VOCABULARY))(texts)
    assert all(np.frombuffer(b"".join(x), "<u4").tolist() == tokenizer.encode(t, add_special_tokens=False).ids
               for t, x in zip(texts, own, strict=True))


def test_packing_places_every_token_once(spark, odd, empty, vocabulary, tokenizer):
    rows = packing.pack(odd, vocabulary, size=64, windows=4, shortest=4).collect()
    for i, text in enumerate(ODD):
        ids, at = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], 0
        for r in sorted((r for r in rows if r["doc_id"] == i), key=lambda r: r["start"]):
            assert (r["start"], r["doc_tokens"]) == (at, len(ids))
            at += r["length"]
            assert r["ids_crc32"] == zlib.crc32(np.array(ids[r["start"]:at], "<u4").tobytes())
        assert at == len(ids)
    windows = collections.defaultdict(list)
    for r in rows:
        windows[r["sequence_id"]].append((r["offset"], r["length"]))
    for pieces in windows.values():
        ends = np.cumsum([0] + [n for _, n in sorted(pieces)])
        assert [o for o, _ in sorted(pieces)] == ends[:-1].tolist() and ends[-1] <= 64
    assert packing.pack(empty, vocabulary).count() == 0


def test_fingerprint_groups_match_all_comparisons(spark, odd, empty):
    rows = {r["doc_id"]: r for r in fingerprints.near_duplicates(odd).collect()}
    assert len(rows) == len(ODD) and rows[0]["fingerprint"] == "0" * 16
    assert rows[13]["component_id"] == 12 and rows[2]["component_id"] == 0
    rng = np.random.default_rng(4)
    base = rng.integers(-2 ** 62, 2 ** 62, 60)
    prints = np.unique(np.concatenate([base] + [base ^ (np.int64(1) << rng.integers(0, 63, 60)) ^ (np.int64(1) << rng.integers(0, 63, 60)) for _ in range(6)]))
    df = spark.createDataFrame([(int(p), i) for i, p in enumerate(prints)], "print long, node long")
    found = {tuple(r) for r in fingerprints.near_pairs(df).distinct().collect()}
    near = np.bitwise_count((prints[:, None] ^ prints[None]).view(np.uint64)) <= 2
    assert found == {(int(a), int(b)) for a, b in np.argwhere(near) if a < b}
    assert fingerprints.near_duplicates(empty).count() == 0


def test_languages_are_told_apart(spark, odd, empty):
    # Made-up words of two invented languages.
    rng = np.random.default_rng(3)
    words = {"aa": ["lumo", "sato", "miru", "kana", "toru"], "bb": ["strecht", "pflunk", "gratz", "schwimpf", "knorz"]}
    docs = spark.createDataFrame([(i, " ".join(rng.choice(words[l], 30)), l, "", 0) for i in range(80) for l in [["aa", "bb"][i % 2]]], SCHEMA)
    got = language.identify(docs, F.col("doc_id") >= 60).join(docs.select("doc_id", "lang"), "doc_id")
    assert got.where("held_out and lang = lang_pred and score > 0.5").count() == 20
    assert {r["lang_pred"] for r in language.identify(odd, F.lit(False)).collect()} == {"und"}
    model = spark.sparkContext.broadcast(language.train(docs, steps=20))
    silent = odd.select("text", language.languages(F.col("text"), model).alias("l")).where("l.lang = 'und' and l.score = 0")
    assert {r["text"] for r in silent.collect()} == {None, "", " ", "\n\n", "12,5 ½ ²"}
    assert language.identify(empty, F.lit(False)).count() == 0


def test_rare_languages_among_many_are_learned(spark):
    # Made-up languages, each written with two letters of its own; the last ones have the fewest documents.
    rng = np.random.default_rng(6)
    pairs = [a + b for a, b in itertools.combinations("abcdefghijklmnopq", 2)][:120]
    rows = [(p, " ".join("".join(rng.choice(list(p), 6)) for _ in range(30))) for i, p in enumerate(pairs) for _ in range(9 if i < 100 else 6)]
    docs = spark.createDataFrame([(i, t, p, "", 0) for i, (p, t) in enumerate(rows)], SCHEMA)
    got = language.identify(docs, F.col("doc_id") % 3 == 0).join(docs.select("doc_id", "lang"), "doc_id").where("held_out").collect()
    rare = [r["lang"] == r["lang_pred"] for r in got if r["lang"] in pairs[100:]]
    assert len(rare) == 40 and sum(rare) >= 36


def test_training_lowers_the_loss():
    words, targets = [b"stone", b"at", b"lamp"], np.array([0, 1, 1])
    model = language.ByteTagger(["x", "y"], hidden=3)
    model.weights = {k: v.astype(np.float64) for k, v in model.weights.items()}
    model.weights["out"] += np.random.default_rng(0).normal(0, 1, model.weights["out"].shape)

    def loss() -> float:
        *_, inside, _, _, _, _, odds = model._tag(sorted(words, key=len, reverse=True))
        right = odds[:, np.arange(3), [0, 1, 1]]
        return -np.log(right[inside]).sum() / inside.sum()

    before = loss()
    model.train(words, targets, steps=60, batch=3, rate=0.02)
    assert loss() < before


def test_slopes_match_numerical_ones():
    words, targets = [b"stone", b"lamp", b"at"], np.array([0, 1, 1])
    model = language.ByteTagger(["x", "y"], hidden=3)
    rng = np.random.default_rng(0)
    model.weights = {k: v + rng.normal(0, 0.5, v.shape) for k, v in model.weights.items()}

    def loss() -> float:
        *_, inside, _, _, _, _, odds = model._tag(words)
        return -np.log(odds[:, np.arange(3), targets][inside]).sum() / inside.sum()

    codes, turned, mirror, inside, live, ahead, behind, both, odds = model._tag(words)
    odds[:, np.arange(3), targets] -= 1
    at_states, slopes = (odds * (inside / inside.sum())[:, :, None]) @ model.weights["out"].T, {}
    model._back("f", codes, live, *ahead, at_states[:, :, :3], slopes)
    model._back("b", turned, live, *behind, at_states[:, :, 3:][mirror, np.arange(3)], slopes)
    for name, spot in [("in_f", (ord("t"), 4)), ("in_b", (ord("a"), 7)), ("state_f", (1, 2)), ("state_b", (2, 8))]:
        values = []
        for step in (1e-2, -2e-2):
            model.weights[name][spot] += step
            values.append(loss())
        model.weights[name][spot] += 1e-2
        assert slopes[name][spot] == pytest.approx((values[0] - values[1]) / 2e-2, rel=0.02, abs=1e-5)


def test_long_words_are_read_whole(monkeypatch):
    monkeypatch.setattr(language, "POSITIONS", 64)
    model = language.ByteTagger(["x", "y"])
    model.weights["out"] += np.random.default_rng(0).normal(0, 1, model.weights["out"].shape).astype(np.float32)
    words = ["日本語の文章です".encode() * 40, b"a", b"stone" * 9]
    for word, total in zip(words, model.tag(words), strict=True):
        assert total == pytest.approx(model._tag([word])[-1].sum((0, 1)), rel=1e-4)


def test_decoder_finds_the_best_of_all_spellings():
    triples = collections.Counter(f"  {w} "[i:i + 3] for w in ["idiot", "list", "boot", "tile", "it"] for i in range(len(w) + 1))
    decoder = toxicity.Decoder(triples)
    for word in ["1d10t", "b00t", "l1i$t", "t-i-l3", "iddi0t"]:
        options = []
        for before, mark in zip(" " + word, word, strict=False):
            dropped = 9.0 if mark in toxicity.STAND_INS else 1.5 if mark == before else 0.5
            options.append([(x, 1.0) for x in toxicity.STAND_INS.get(mark, "")] + [(mark, 0.0)] * mark.isalpha()
                           + [("", dropped)] * (not mark.isalpha() or mark == before))
        costs = {}
        for path in itertools.product(*options):
            text = "".join(x for x, _ in path)
            cost = sum(c for _, c in path) + sum(decoder._cost(f"  {text} "[i:i + 2], f"{text} "[i]) for i in range(len(text) + 1))
            costs[text] = min(cost, costs.get(text, math.inf))
        assert costs[decoder.restore(word)] == pytest.approx(min(costs.values()))


def test_disguised_insults_are_found(spark, odd, empty):
    # Made-up documents; every fourth holds one of two insults.
    rng = np.random.default_rng(5)
    plain = ["the", "river", "bends", "near", "green", "hills", "and", "old", "stone", "walls"]
    texts = [" ".join([*rng.choice(plain, 12), *(["moron", "idiot"] if i % 4 == 0 else [])]) for i in range(80)]
    docs = spark.createDataFrame([(i, t, None, "", 0) for i, t in enumerate(texts)], SCHEMA)
    labels = spark.createDataFrame([(i, 1, int(i % 4 == 0)) for i in range(80)] + [(200, None, None)], "doc_id long, quality int, toxic int")
    lexicon = spark.sparkContext.broadcast(toxicity.train(docs, labels))
    asked = [("an 1d10t", 1), ("m0r0n!!", 1), ("you i d i o t", 1), ("idiooot", 1), ("green hills", 0), ("", 0), (None, 0), ("t h e r i v e r", 0)]
    got = spark.createDataFrame(asked, "text string, toxic int").withColumn("score", toxicity.toxicity(F.col("text"), lexicon))
    assert got.where("(score >= 0.3) <> (toxic = 1) or score < 0 or score > 1").count() == 0
    assert toxicity.assess(odd, labels.limit(0), F.lit(False)).where("predicted = 0").count() == len(ODD)
    assert toxicity.assess(empty, labels, F.lit(False)).count() == 0


def test_rare_insults_are_learned_from_a_large_corpus(spark):
    # Made-up documents; half hold an insult, and only twenty of them the rarer one.
    texts = [(i, "green hills and old walls" if i % 2 else "you moron" if i >= 40 else "you idiot", i % 2) for i in range(9000)]
    docs = spark.createDataFrame([(i, text) for i, text, _ in texts], "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1 - clean) for i, _, clean in texts], "doc_id long, toxic int")
    learned = toxicity.train(docs, labels).terms
    assert learned["idiot "] == pytest.approx(20 / 21)
    assert learned["moron "] == pytest.approx(4480 / 4481)


def test_text_scores_match_counting(spark, odd, empty):
    def tokens(text):
        return (text or "").encode().lower().split()

    rows = text_model.score(odd, F.col("doc_id") % 5 == 0).collect()
    train = [t for i, t in enumerate(ODD) if i % 5]
    counts = collections.Counter(w for t in train for w in tokens(t))
    total, distinct = sum(counts.values()) + len(train), len(counts) + 1
    for r in rows:
        own = [*(counts[w] for w in tokens(ODD[r["doc_id"]])), len(train)]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(own), sum(c > 0 for c in own), total)
        assert r["base_score"] == pytest.approx(sum(math.log10((c + 0.1) / (total + 0.1 * (distinct + 1))) for c in own))
        assert r["score"] < 0
    assert len(rows) == len(ODD) and text_model.score(empty, F.lit(False)).count() == 0


def test_chances_count_every_training_text(spark):
    # Each text repeats one class of its own.
    texts = spark.createDataFrame([(i, i >= 12, bytearray([i] * 50)) for i in range(14)], "row long, held_out boolean, classes binary")
    likeliest = text_model._train(texts).emit.max(0)
    assert (likeliest[:12] > 0.01).all() and (likeliest[12:] < 0.01).all()


def test_forward_recursion_sums_over_all_state_paths():
    from itertools import product
    states = text_model.LatentStates()
    seen = np.array([3, 200, 255], np.uint8)
    chance = sum(states.start[p[0]] * states.emit[p[0], seen[0]] * math.prod(
        states.move[a, b] * states.emit[b, s] for a, b, s in zip(p, p[1:], seen[1:], strict=False))
        for p in product(range(text_model.STATES), repeat=3))
    assert states.log10([seen, seen[:1]])[0] == pytest.approx(math.log10(chance))


def test_expected_counts_match_all_state_paths():
    states, texts = text_model.LatentStates(), [np.array(t, np.uint8) for t in ([3, 200, 3, 255], [7, 255], [255])]
    n = text_model.STATES
    starts, moves, emits = np.zeros(n), np.zeros((n, n)), np.zeros((n, text_model.CLASSES))
    for seen in texts:
        paths = list(itertools.product(range(n), repeat=len(seen)))
        odds = np.array([states.start[p[0]] * math.prod(states.emit[a, s] for a, s in zip(p, seen, strict=True))
                         * math.prod(states.move[a, b] for a, b in itertools.pairwise(p)) for p in paths])
        for p, share in zip(paths, odds / odds.sum(), strict=True):
            starts[p[0]] += share
            for a, b in itertools.pairwise(p):
                moves[a, b] += share
            for a, s in zip(p, seen, strict=True):
                emits[a, s] += share
    for positions in (1, 3, 100):
        assert states.expected(texts, positions) == pytest.approx(np.concatenate([starts, moves.ravel(), emits.ravel()]), rel=1e-3, abs=1e-5)


def test_frequent_words_have_classes_of_their_own(spark, monkeypatch):
    monkeypatch.setattr(text_model, "FREQUENT", 10)
    counts = spark.createDataFrame([(f"w{i:03}", 5) for i in range(200)], "word string, n long")
    words = text_model.Words(counts, 4)
    assert list(words.rows) == [f"w{i:03}".encode() for i in range(text_model.OWN_CLASS)]
    assert words.total.sum() == 1004 and words.distinct.sum() == 201


def test_licences_need_their_sentences_in_order(spark, odd):
    bsd = ["Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
           "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
           "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."]
    texts = ["Intro.\nReleased under the MIT License.\nMore.", "\n".join(bsd), "\n".join(bsd[::-1]), "Licensed under the Apache License, Version 2.0.", "No licence here."]
    got = licences.scan(spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id int, text string")).orderBy("doc_id").collect()
    assert [r["licences"] for r in got] == [["MIT"], ["BSD-2-Clause"], [], ["Apache-2.0"], []]
    assert licences.scan(odd).where(F.size("licences") == 0).count() == len(ODD)


GPL = """This {} is free software{} you can redistribute it and/or modify
it under the terms of the GNU {} Public License as published by
the Free Software Foundation{} """
OR_LATER = """either version {} of the License, or
(at your option) any later version."""
BSD = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.
"""
#: The standard notice of every licence.
NOTICES = {
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.""",
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.""",
    "BSD-2-Clause": BSD,
    "BSD-3-Clause": BSD + """
3. Neither the name of the copyright holder nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission.""",
    **{f"{name}-{version if '.' in version else version + '.0'}-{kind}": GPL.format(thing, mark, title, "," if mark == ":" else ";") + end.format(version)
       for name, version, thing, mark, title in [
           ("GPL", "3", "program", ":", "General"), ("GPL", "2", "program", ";", "General"), ("LGPL", "3", "program", ":", "Lesser General"),
           ("LGPL", "2.1", "library", ";", "Lesser General"), ("LGPL", "2", "library", ";", "Library General"), ("AGPL", "3", "program", ":", "Affero General")]
       for kind, end in [("or-later", OR_LATER), ("only", "version {}.")]},
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "CC-BY-SA-4.0": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    "CC-BY-NC-4.0": "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    "CC-BY-ND-4.0": "This work is licensed under CC BY-ND 4.0.",
    "CC-BY-NC-SA-4.0": "This work is licensed under CC BY-NC-SA 4.0.",
    "CC-BY-NC-ND-4.0": "This work is licensed under CC BY-NC-ND 4.0.",
    "CC0-1.0": """To the extent possible under law, the person who associated CC0 with this work has waived
all copyright and related or neighboring rights to this work.""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public
License, v. 2.0. If a copy of the MPL was not distributed with this
file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
    "EPL-2.0": """This program and the accompanying materials are made available under the
terms of the Eclipse Public License 2.0 which is available at
https://www.eclipse.org/legal/epl-2.0/""",
    "EPL-1.0": """All rights reserved. This program and the accompanying materials
are made available under the terms of the Eclipse Public License v1.0
which accompanies this distribution, and is available at
http://www.eclipse.org/legal/epl-v10.html""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies.""",
    "0BSD": """Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted.""",
    "BSL-1.0": """Distributed under the Boost Software License, Version 1.0.
(See accompanying file LICENSE_1_0.txt or copy at
https://www.boost.org/LICENSE_1_0.txt)""",
    "Zlib": """Permission is granted to anyone to use this software for any purpose,
including commercial applications, and to alter it and redistribute it
freely, subject to the following restrictions:""",
    "Unlicense": "This is free and unencumbered software released into the public domain.",
}


def test_standard_notices_are_recognised_however_wrapped(spark):
    assert NOTICES.keys() == {name for name, _ in licences.RULES}
    texts = []
    for name, notice in NOTICES.items():
        narrow = "\n\n".join(textwrap.fill(p, 40, break_long_words=False) for p in notice.split("\n\n"))
        texts += [(name, "Copyright 2020 A. Author\n\n" + t + "\n\nMore text.") for t in (
            notice, narrow, " ".join(notice.split()), "/*\n" + textwrap.indent(narrow, " * ", lambda _: True) + "\n */",
            textwrap.indent(notice, "# ", lambda _: True), notice.replace("\n", "\r\n"))]
    got = licences.scan(spark.createDataFrame([(i, t) for i, (_, t) in enumerate(texts)], "doc_id int, text string"))
    assert {r["doc_id"]: r["licences"] for r in got.collect()} == {i: [name] for i, (name, _) in enumerate(texts)}
    other = ["This is not licensed under the MIT License.", "This is not\nlicensed under the MIT License."]
    assert licences.scan(spark.createDataFrame(enumerate(other), "doc_id int, text string")).where("size(licences) > 0").count() == 0


def test_callers_can_name_their_own_licences(spark):
    docs = spark.createDataFrame([(0, "Intro. Use it as\nyou like, Ann!"), (1, "Licensed under the MIT License.")], "doc_id int, text string")
    own = {"Use it as you like, Ann": "ann+1"}
    for sentences, rules, expected in [(own, [("Ann", ["ann+1"])], [["Ann"], []]),
                                       (licences.SENTENCES | own, [*licences.RULES, ("Ann", ["ann+1"])], [["Ann"], ["MIT"]])]:
        assert [r["licences"] for r in licences.scan(docs, sentences, rules).orderBy("doc_id").collect()] == expected
