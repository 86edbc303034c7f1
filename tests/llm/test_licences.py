"""Licence notices against a plain word search, and expressions against their meaning; the texts are made up."""

from __future__ import annotations

import random
import re

import pytest

from terrapix.llm import licences as L


def expression(text):
    return L.read_expression(text.lower().encode(), 0)


@pytest.mark.parametrize(
    ("text", "tokens", "restriction"),
    [
        ("MIT", ["mit"], 0.1),
        ("MIT OR GPL-3.0-only AND AGPL-3.0", ["mit", "or", "gpl-3.0-only", "and", "agpl-3.0"], 0.1),
        ("(MIT OR GPL-3.0-only) AND AGPL-3.0", ["(", "mit", "or", "gpl-3.0-only", ")", "and", "agpl-3.0"], 0.8),
        ("GPL-2.0 WITH Classpath-exception-2.0 AND MIT", ["gpl-2.0", "with", "classpath-exception-2.0", "and", "mit"], 0.3),
        ("MIT/Apache-2.0.", ["mit", "or", "apache-2.0"], 0.1),
        ("((GPLv3+ and mpl2", ["(", "(", "gplv3+", "and", "mpl2", ")", ")"], 0.6),
        ("MIT AND", ["mit"], 0.1),
        ("MIT) OR GPL", ["mit"], 0.1),
        ("MIT and some more", ["mit"], 0.1),
    ],
)
def test_expressions(text, tokens, restriction):
    assert expression(text) == tokens
    assert L.evaluate(tokens) == pytest.approx(restriction)


@pytest.mark.parametrize("text", ["", "OR MIT", "mitten", "()", "with x-exception", "unknown-1.0"])
def test_no_expression(text):
    assert expression(text) == []


def test_notices_equal_a_plain_search():
    rng = random.Random(2)
    parts = ["MIT", "license", "License,", "apache", "general", "Public", "LICENSE:", "\n", "é", "Lesser", "x1", "--", "mit"]
    for text in ["", " ", "MIT license MIT License"] + [" ".join(rng.choices(parts, k=40)) for _ in range(200)]:
        lower = "".join(c.lower() if c.isascii() else c for c in text)
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
        want = sorted(
            (i, phrase) for phrase in L.NOTICES for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split()
        )
        n_words, notices, _ = L.find_licences(text)
        assert n_words == len(words) and sorted((n["word"], n["phrase"]) for n in notices) == want


def test_table_scan_keeps_every_row(spark):
    texts = [None, "", "SPDX-License-Identifier: (MIT OR Apache-2.0)\ncode", "word " * 100_000 + "\nlicense = 'ISC'", "The MIT -- License"] * 2
    docs = spark.createDataFrame([(None if i == 9 else i % 5, t, 3) for i, t in enumerate(texts)], "doc_id long, text string, n_words int")
    found = L.scan_licences(docs).collect()
    assert sorted(str(r["doc_id"]) for r in found) == sorted(str(None if i == 9 else i % 5) for i in range(10))
    by_length = {r["n_words"]: r for r in found}
    assert by_length[0]["notices"] == [] and by_length[9]["expressions"][0]["licences"] == ["apache", "mit"]
    assert by_length[100_002]["expressions"][0]["word"] == 100_001 and by_length[3]["notices"][0]["word"] == 1
    assert L.scan_licences(docs.limit(0)).count() == 0
