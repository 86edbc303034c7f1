"""Near words and their leading forms against all pairs on small made-up vocabularies."""

from __future__ import annotations

import random

import pytest

from terrapix.llm import spelling


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


@pytest.fixture(scope="module")
def words():
    rng = random.Random(3)
    found = {"".join(rng.choices("abcdeéÿ", k=rng.randint(4, 9))) for _ in range(120)}
    for word in sorted(found) * 3:
        at = rng.randrange(len(word))
        found.add(rng.choice([word[:at] + word[at + 1 :], word[:at] + rng.choice("abÀz") + word[at + 1 :], word[:at] + "a" + word[at:]]))
    # Anagrams, repeated letters, a very long word and its variant, and characters beyond two bytes.
    found |= {"abcdefg", "gfedcba", "aaaaaaa", "aaaaaaaa", "x" * 3000, "x" * 3001, "naïve😀", "naïve😁"}
    return {word: rng.choice([1, 2, 3, 40, 41, 900]) for word in sorted(found)}


@pytest.mark.parametrize("cell_words", [20_000, 10])
def test_variants_equal_all_pairs(spark, words, monkeypatch, cell_words):
    monkeypatch.setattr(spelling, "CELL_WORDS", cell_words)
    near = {a: [b for b in words if one_edit(a, b)] for a in words}
    form = {}
    for a, found in near.items():
        best = min(found, key=lambda b: (-words[b], b), default=None)
        form[a] = best if best is not None and words[best] >= 10 * words[a] else None
    got = spelling.spelling_variants(spark.createDataFrame(list(words.items()), "word string, n long")).collect()
    assert len(got) == len(words)
    for row in got:
        root = row["word"]
        while form[root] is not None:
            root = form[root]
        want = (form[row["word"]], root, words[row["word"]], len(near[row["word"]]), words.get(form[row["word"]]))
        assert (row["form"], row["root"], row["n"], row["n_near"], row["form_n"]) == want
    assert any(form.values())


def test_words_are_counted_in_all_texts(spark):
    texts = ["Überall ÜBERALL, überall", None, "", "one Letters letters LETTERS2letters", "x" * 50_000 + " " + "x" * 50_000]
    docs = spark.createDataFrame([(t, 1, 2) for t in texts], "text string, word int, n int")
    got = {r["word"]: r["n"] for r in spelling.count_words(docs).collect()}
    assert got == {"letters": 4, "x" * 50_000: 2, "Überall": 2}  # only A-Z change to lower case


def test_no_words_give_no_rows(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "word string, n long")).count() == 0
