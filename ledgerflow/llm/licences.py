"""Licence recognition by sentences.

Each known licence sentence has an identifier.  A text becomes the sequence of identifiers of its
sentences, and a rule names the licence whose identifiers occur in that order.
Everything runs as Spark expressions.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm import tables

#: GNU licences: identifier, published name, and title and version in their notices.
GNU = [("gpl-3", "GPL-3.0", "general", "3"), ("gpl-2", "GPL-2.0", "general", "2"), ("lgpl-3", "LGPL-3.0", "lesser general", "3"),
       ("lgpl-2-1", "LGPL-2.1", "lesser general", "2.1"), ("lgpl-2", "LGPL-2.0", "library general", "2"), ("agpl-3", "AGPL-3.0", "affero general", "3")]
#: Creative Commons licences: identifier, published name, and title.
CREATIVE_COMMONS = [("cc-by-nc-4", "CC-BY-NC-4.0", "Attribution-NonCommercial"), ("cc-by-sa-4", "CC-BY-SA-4.0", "Attribution-ShareAlike"),
                    ("cc-by-4", "CC-BY-4.0", "Attribution"), ("cc-by-nd-4", "CC-BY-ND-4.0", "Attribution-NoDerivatives"),
                    ("cc-by-nc-sa-4", "CC-BY-NC-SA-4.0", "Attribution-NonCommercial-ShareAlike"),
                    ("cc-by-nc-nd-4", "CC-BY-NC-ND-4.0", "Attribution-NonCommercial-NoDerivatives")]
#: What "licensed under" can be followed by.
NAMES = {
    "the MIT License": "mit", "the ISC License": "isc", "the zlib License": "zlib", "the Unlicense": "unlicense", "CC0 1.0": "cc0", "CC0 1.0 Universal": "cc0",
    "the BSD 2-Clause License": "bsd-2", "the 2-Clause BSD License": "bsd-2", "the BSD 3-Clause License": "bsd-3", "the 3-Clause BSD License": "bsd-3",
    **{f"the {title} {version}": i for i, title, number in [
        ("apache-2", "Apache License", "2.0"), ("mpl-2", "Mozilla Public License", "2.0"), ("epl-2", "Eclipse Public License", "2.0"),
        ("epl-1", "Eclipse Public License", "1.0"), ("boost", "Boost Software License", "1.0")] for version in (number, f"v{number}", f"v. {number}", f"version {number}")},
    **{f"the GNU {title} Public License {lead}{number}": i for i, _, title, version in GNU for lead in ("version ", "v")
       for number in {version, version if "." in version else f"{version}.0"}},
    **{name: i for i, short, title in CREATIVE_COMMONS
       for name in (short, f"a Creative Commons {title} 4.0 International License", f"the Creative Commons {title} 4.0 International License")},
}
#: Known sentences and their identifiers; only letters a-z in either case and digits count.
SENTENCES = {
    **{f"{lead} under {name}": i for name, i in NAMES.items()
       for lead in ("licensed", "released", "distributed", *(f"this {x} is licensed" for x in ("work", "project", "program", "software", "file")))},
    "licensed under the apache license version 2 0 the license": "apache-2",
    "you may not use this file except in compliance with the license": "apache-comply",
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so subject to the following conditions": "mit-grant",
    "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software": "mit-notice",
    **{f"this {x} is free software you can redistribute it and or modify it under the terms of the gnu {title} public license {rest}": i + later
       for i, _, title, version in GNU for x in ("program", "library", "software", "file") for rest, later in [
           (f"as published by the free software foundation either version {version} of the license or at your option any later version", "-later"),
           (f"as published by the free software foundation version {version}", ""),
           (f"as published by the free software foundation version {version} of the license", ""),
           (f"version {version} as published by the free software foundation", "")]},
    "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met": "bsd-grant",
    "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer": "bsd-source",
    "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the documentation and or other materials provided with the distribution": "bsd-binary",
    "neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission": "bsd-endorse",
    "this source code form is subject to the terms of the mozilla public license v 2 0": "mpl-2",
    **{f"permission to use copy modify and {x}distribute this software for any purpose with or without fee is hereby granted{rest}": i
       for x in ("", "or ") for rest, i in [("", "bsd-0"), (" provided that the above copyright notice and this permission notice appear in all copies", "isc")]},
    **{f"this program and the accompanying materials are made available under the terms of the eclipse public license {rest}": i for http in ("http", "https") for rest, i in [
        (f"2 0 which is available at {http} www eclipse org legal epl 2 0", "epl-2"),
        (f"v2 0 which accompanies this distribution and is available at {http} www eclipse org legal epl v20 html", "epl-2"),
        (f"v1 0 which accompanies this distribution and is available at {http} www eclipse org legal epl v10 html", "epl-1")]},
    "to the extent possible under law the person who associated cc0 with this work has waived all copyright and related or neighboring rights to this work": "cc0",
    "this work is marked with cc0 1 0 universal": "cc0",
    "this work is marked with cc0 1 0": "cc0",
    "this is free and unencumbered software released into the public domain": "unlicense",
    "permission is granted to anyone to use this software for any purpose including commercial applications and to alter it and redistribute it freely subject to the following restrictions": "zlib",
}
#: Licences and the identifiers that must follow one another, other sentences between them allowed.
#: A rule is ignored where an earlier one with the same identifiers and more has matched.
RULES = [
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("BSD-3-Clause", ["bsd-3"]),
    ("BSD-2-Clause", ["bsd-2"]),
    ("0BSD", ["bsd-0"]),
    ("MIT", ["mit-grant", "mit-notice"]),
    ("MIT", ["mit"]),
    ("Apache-2.0", ["apache-2"]),
    *[(f"{name}-or-later", [f"{i}-later"]) for i, name, _, _ in GNU],
    *[(f"{name}-only", [i]) for i, name, _, _ in GNU],
    *[(name, [i]) for i, name, _ in CREATIVE_COMMONS],
    ("CC0-1.0", ["cc0"]),
    ("MPL-2.0", ["mpl-2"]),
    ("EPL-2.0", ["epl-2"]),
    ("EPL-1.0", ["epl-1"]),
    ("ISC", ["isc"]),
    ("BSL-1.0", ["boost"]),
    ("Zlib", ["zlib"]),
    ("Unlicense", ["unlicense"]),
]


def _plain(sentence: str) -> str:
    """Lower-case words with single blanks between them."""
    words = re.findall("[a-z0-9]+", sentence.lower())
    if not words:
        raise ValueError(f"no letter a-z or digit in the sentence {sentence!r}")
    return " ".join(words)


def sentence_ids(text: Column, sentences: dict[str, str] = SENTENCES) -> Column:
    """Identifiers of the known sentences of a text, in order.

    A known sentence begins and ends at a stop, colon or semicolon before white space, at a line break that no
    small letter follows, or at an end of the text.  Within it, marks and line breaks don't matter, so it may be
    wrapped in a comment block.
    """
    sentences = {_plain(s): i for s, i in sentences.items()}
    # Texts without the longest word of any sentence hold none, so most need no search.
    worth = F.lower(text).rlike("|".join(sorted({max(s.split(), key=len) for s in sentences})))
    joined = F.regexp_replace(text, r"(?<![.:;!?\s])[ \t]*\n[ \t]*(?=[a-z(])", " ")
    # Words are parted by a blank, or by a line break where a sentence can begin or end.
    cut = F.concat(F.lit("\n"), F.regexp_replace(joined, r"(?<=[.:;!?])\s+", "\n"), F.lit("\n"))
    line = F.regexp_replace(F.regexp_replace(F.lower(cut), r"[^a-z0-9\n]+", " "), r" ?\n[ \n]*", "\n")
    longest_first = "|".join(s.replace(" ", r"[ \n]") for s in sorted(sentences, key=len, reverse=True))
    found = F.regexp_extract_all(line, F.lit(rf"(?<=\n)(?:{longest_first})(?=\n)"), F.lit(0))
    known = F.create_map(*[F.lit(x) for pair in sentences.items() for x in pair])
    return F.when(worth, F.transform(found, lambda s: known[F.translate(s, "\n", " ")])).otherwise(F.array().cast("array<string>"))


def licences(ids: Column, rules: list[tuple[str, list[str]]] = RULES) -> Column:
    """Licences whose rules an identifier sequence satisfies."""
    line = F.concat(F.lit("|"), F.array_join(ids, "|"), F.lit("|"))
    found = []
    for n, (name, rule) in enumerate(rules):
        match = line.rlike(".*?".join(rf"\|{re.escape(i)}(?=\|)" for i in rule))
        for _, longer in rules[:n]:
            if set(rule) < set(longer):
                match = match & ~line.rlike(".*?".join(rf"\|{re.escape(i)}(?=\|)" for i in longer))
        found.append(F.when(match, F.lit(name)))
    return F.array_distinct(F.array_compact(F.array(*found)))


def scan(docs: DataFrame, sentences: dict[str, str] = SENTENCES, rules: list[tuple[str, list[str]]] = RULES) -> DataFrame:
    """Licences of every text: ``doc_id``, ``sentence_ids`` and ``licences``, both empty where nothing is known.

    Null and empty texts have neither; repeated rows repeat their result; other columns are not read.
    ``sentences`` and ``rules`` replace the known ones; add to :data:`SENTENCES` and :data:`RULES` to extend them.
    """
    ids = docs.select("doc_id", F.coalesce(sentence_ids(F.col("text"), sentences), F.array().cast("array<string>")).alias("sentence_ids"))
    return ids.withColumn("licences", licences(F.col("sentence_ids"), rules))


def corpus_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licences named in the whole documents table."""
    return scan(tables.read(spark, folder, "documents"))
