"""Operators on texts against plain computations on small rows built here; secrets and odd strings are made up."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from terrapix.llm import bpe, decontamination, language, quality, secrets, sharding, simhash, token_files
from terrapix.llm.pretokens import SPLIT_PATTERN

SCHEMA = "doc_id long, text string, lang string, source string"
ODD = [None, "", " ", "\n\n", "a", "  two  spaces\tand\r\ntabs \n x", "é   ü x", "<|endoftext|> it's", "\x00\x1c a!\x1cb", "wo " * 30_000]


def rows(texts):
    return [(i, text, "en", "web") for i, text in enumerate(texts)]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdeghilnorstu", k=rng.randint(1, 9))) for _ in range(400)]
    plain = [" ".join(rng.choices(words, k=rng.randint(1, 200))) + rng.choice([".", "\n", ""]) for _ in range(60)]
    return ODD + plain + plain[:5]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame(rows(texts), SCHEMA).coalesce(2)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_encoding_equals_the_library_and_decodes_exactly(docs, empty, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    own = tiktoken.Encoding("test", pat_str=SPLIT_PATTERN, mergeable_ranks=bpe.read_ranks(path), special_tokens={})
    found = {r["doc_id"]: r for r in bpe.decode_ids(bpe.encode_texts(docs, path), path).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        assert found[i]["ids"] == own.encode_ordinary(text or "")
        assert bytes(found[i]["decoded"]) == (text or "").encode()
    assert bpe.encode_texts(empty, path).count() == 0


def test_token_files_hold_every_document_in_order(docs, empty, texts, tmp_path):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    files = token_files.write_token_files(docs, path, str(tmp_path / "tokens"))
    found = {r["key"]: r for r in token_files.read_documents(files).collect()}
    start = 0
    for i, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        assert (found[i]["start"], found[i]["n_tokens"], found[i]["ids_crc32"]) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    table = token_files.sequences(files.first()["file"])
    assert table.schema.field("ids").type.list_size == token_files.LENGTH
    assert token_files.read_documents(token_files.write_token_files(empty, path, str(tmp_path / "none"))).count() == 0


def test_token_encoders_are_built_once_and_keep_to_their_tokenizer():
    from tokenizers import Tokenizer, normalizers

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces = [" Straße", "\nÉtude", " 漢字🙂", "Plain", " a,b", "  ", " <|endoftext|>"]
    for normalizer in (None, normalizers.Lowercase()):
        if normalizer:
            tokenizer.normalizer = normalizer
        tokenizer.encode_special_tokens = True
        encode = token_files._encoder(tokenizer.to_str())
        assert encode is token_files._encoder(tokenizer.to_str())
        expected = [np.array(tokenizer.encode(p, add_special_tokens=False).ids, np.uint16).tobytes() for p in pieces]
        assert encode(pieces[:3]) + encode(pieces)[3:] == expected == encode(pieces)


def test_token_files_take_null_and_repeated_keys(spark, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = spark.createDataFrame([(None, "a b"), (3, "x"), (3, "x y"), (None, None), (1, " ")], "doc_id long, text string")
    found = token_files.read_documents(token_files.write_token_files(docs, path, str(tmp_path / "tokens"))).collect()
    assert sorted(((r["key"] or 0), r["n_tokens"]) for r in found) == [(0, 1), (0, 3), (1, 2), (3, 2), (3, 3)]
    assert [r["key"] for r in sorted(found, key=lambda r: r["start"])] == [None, None, 1, 3, 3]


def test_secrets_equal_regular_expressions():
    patterns = {
        "assign": r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]{8,}|[A-Za-z0-9+/_.=-]+)""",
        "access": "AKIA[A-Z0-9]+", "hex": "[0-9a-f]+",
    }
    least = {"assign": 8, "access": 16, "hex": 32}
    pieces = ["token", "Secret", "api_key", " ", ":", "=", '"', "abc12345", "é", "AKIA", "ABCD1234EFGH", "0", "ab12cd34ef56ab12", "\n"]
    rng = random.Random(1)
    for _ in range(3_000):
        text = "".join(rng.choices(pieces, k=rng.randint(0, 14)))
        wanted = []
        for order, (kind, pattern) in enumerate(patterns.items()):
            for match in re.finditer(pattern, text):
                if len(match[match.re.groups]) >= least[kind]:
                    wanted.append((match.start(), order, kind, match.end()))
        wanted = [(kind, start, end) for start, _, kind, end in sorted(wanted)]
        assert [s for s in secrets.find_secrets(text) if s[0] in patterns] == wanted
    assert secrets.redact('x token = "abcdefgh12" y') == 'x [assign]" y'


def test_near_duplicates_join_all_fingerprints_within_two_bits(spark, monkeypatch, docs, empty):
    rng = random.Random(3)
    bits = [rng.getrandbits(64) for _ in range(40)]
    for _ in range(200):  # chains of small changes
        bits.append(rng.choice(bits) ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)))
    bits = sorted(set(bits))
    parent = list(range(len(bits)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i in range(len(bits)):
        for j in range(i):
            if (bits[i] ^ bits[j]).bit_count() <= 2:
                parent[max(root(i), root(j))] = min(root(i), root(j))
    wanted = Counter(root(i) for i in range(len(bits)))
    frame = spark.createDataFrame([(b - (1 << 64) if b >> 63 else b,) for b in bits], "bits long")
    for crowded in (2, 1000):  # by whole values, and by halves
        monkeypatch.setattr(simhash, "CROWDED", crowded)
        found = simhash.connected_components(simhash.near_links(frame)).groupBy("component").count().collect()
        assert sorted(r["count"] for r in found) == sorted(n for n in wanted.values() if n > 1)
    groups = {r["doc_id"]: r["component_id"] for r in simhash.near_duplicates(docs).collect()}
    assert groups[0] == groups[1] == groups[2] == 0 and groups[70] == 10
    assert simhash.near_duplicates(empty).count() == 0


def test_quality_statistics_and_outliers(spark, docs, empty, texts):
    def repeated(words):
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        counts = Counter(windows)
        return len({i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(8)})

    found = {r["doc_id"]: r for r in quality.judge_quality(docs).collect()}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        assert (found[i]["n_words"], found[i]["n_repeat_words"], found[i]["word_chars"]) == (len(words), repeated(words), sum(map(len, words)))
    rng = random.Random(4)
    clean = [" ".join("".join(rng.choices("abcde", k=rng.randint(2, 8))) for _ in range(100)) for _ in range(300)]
    junk = [text.replace(" ", "### ") for text in clean[:20]]
    judged = {r["doc_id"]: r["kept"] for r in quality.judge_quality(spark.createDataFrame(rows(clean + junk), SCHEMA)).collect()}
    assert all(judged[i] for i in range(300)) and not any(judged[i] for i in range(300, 320))
    assert quality.judge_quality(empty).count() == 0


def test_small_sources_are_judged_by_their_language_or_the_corpus(spark):
    rng = random.Random(8)
    text = lambda: " ".join("".join(rng.choices("abcde", k=rng.randint(2, 8))) for _ in range(100))
    junk = lambda: text().replace(" ", "### ")
    large = [(text(), "en", "web") for _ in range(300)]
    small = [(text(), "en", "forum"), (text(), "xx", "web"), (junk(), "en", "lone"), (junk(), "yy", "web")] + [(junk(), "en", "alike")] * 5
    long_words = ("abcdefgh" * 5 + " ") * 7 + " ".join("abcdefgh" * 4 + letter for letter in "abcdefghijklmnopqrst")
    small.append((long_words, "zz", "web"))
    found = spark.createDataFrame([(i, *row) for i, row in enumerate(large + small)], SCHEMA)
    judged = {r["doc_id"]: r["kept"] for r in quality.judge_quality(found).collect()}
    assert [judged[i] for i in range(310)] == [True] * 302 + [False] * 8


def test_repeated_words_alone_reject_a_document(spark):
    rng = random.Random(9)
    words = lambda n: ["".join(rng.choices("abcde", k=rng.randint(2, 8))) for _ in range(n)]
    passage = words(42)
    texts = [words(300) for _ in range(300)] + [words(100) + passage + words(50) + passage + words(66)]
    judged = {r["doc_id"]: r for r in quality.judge_quality(spark.createDataFrame(rows([" ".join(t) for t in texts]), SCHEMA)).collect()}
    assert not judged[300]["base_failed"] and [judged[i]["kept"] for i in range(301)] == [True] * 300 + [False]


def test_benchmark_items_are_found_with_changed_words(spark, docs):
    rng = random.Random(6)
    word = lambda: "".join(rng.choices("bcdfglmnprst", k=6))
    items = [[word() for _ in range(30)] for _ in range(5)]
    changed = [w if i % 8 else word() for i, w in enumerate(items[1])]
    other = [w if i % 2 else word() for i, w in enumerate(items[2])]
    filler = lambda: [word() for _ in range(40)]
    texts = [filler() + items[0] + filler(), filler() + changed, filler() + other, filler()]
    corpus = spark.createDataFrame(rows([" ".join(t).upper() for t in texts] + [None, ""]), SCHEMA)
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)] + [(9, None), (10, "too short")], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]) for r in decontamination.benchmark_overlaps(corpus, benchmark).collect()}
    assert found == {(0, 0), (1, 1)}
    assert decontamination.benchmark_overlaps(corpus, benchmark.limit(0)).count() == 0


def test_languages_of_held_out_texts(spark):
    rng = random.Random(7)
    parts = {"aa": "ba ke lo mi nu ra".split(), "bb": "sch ung ein ver lich keit".split()}
    text = lambda lang, n: " ".join("".join(rng.choices(parts[lang], k=3)) for _ in range(n))
    labelled = spark.createDataFrame([(text(lang, 80), lang) for lang in parts for _ in range(60)] + [(None, "aa"), ("x", None)], "text string, lang string")
    held_out = [(text(lang, n), lang) for lang in parts for n in (8, 30, 3000)] + [(None, "und"), ("12 !", "und")]
    found = language.identify_languages(spark.createDataFrame(held_out, "text string, wanted string"), language.train_dictionaries(labelled))
    for row in found.collect():
        assert row["lang_pred"] == row["wanted"] and 0 <= row["score"] <= 1 and row["accepted"] == (row["wanted"] != "und")


def test_long_texts_of_no_learned_language_are_rejected():
    rng = random.Random(10)
    parts = {"aa": "ba ke lo mi nu ra".split(), "bb": "sch ung ein ver lich keit".split()}
    text = lambda lang, n: " ".join("".join(rng.choices(parts[lang], k=3)) for _ in range(n))
    model = language.LanguageModel({lang: text(lang, 8000).encode() for lang in parts})
    for length in (5_000, 50_000):
        scores = [model.predict("".join(rng.choices("abcdefghijklmnopqrstuvwxyz ", k=length)))[1] for _ in range(20)]
        assert max(scores) < language.LEAST_SCORE
        for lang in parts:
            found, score = model.predict(text(lang, length // 8))
            assert found == lang and score >= language.LEAST_SCORE


def test_cleaning_keeps_documents_whose_ids_repeat_or_are_missing(spark, tmp_path):
    rng = random.Random(11)
    word = lambda: "".join(rng.choices("bcdfglmnprst", k=6))
    first, second, third, fourth, item = (" ".join(word() for _ in range(60)) for _ in range(5))
    texts = [(7, first), (7, second), (8, first), (None, third), (None, fourth), (None, second), (7, item), (None, item + " " + word())]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    kept = corpus_pipeline.keep_one_of_each(spark, docs.where(~F.col("text").startswith(item)), str(tmp_path))
    wanted = sorted([(7, first), (7, second), (None, third), (None, fourth)], key=str)
    assert sorted(map(tuple, kept.collect()), key=str) == wanted
    clean = corpus_pipeline.drop_benchmark_items(spark, docs, str(tmp_path))
    assert sorted(map(tuple, clean.collect()), key=str) == sorted(texts[:6], key=str)


def test_shards_are_even_and_few_documents_move(spark, empty):
    docs = spark.range(1000).selectExpr("id AS doc_id", "'x' AS shard")
    eight, nine = ({r["doc_id"]: r for r in sharding.assign_shards(docs, n).collect()} for n in (8, 9))
    assert set(Counter(r["shard"] for r in eight.values()).values()) == {125}
    assert sorted(r["slot"] for r in eight.values() if r["shard"] == 3) == list(range(125))
    assert sum(eight[i]["shard"] != nine[i]["shard"] for i in eight) < 250
    assert sharding.assign_shards(empty).count() == 0


def test_short_and_very_long_benchmark_items(spark):
    rng = random.Random(8)
    words = ["".join(rng.choices("abcdefghiklmnoprstu", k=6)) for _ in range(20_000)]
    items = [(1, " ".join(words[:5])), (2, " ".join(words[10:18])), (3, " ".join(words[20:30])), (4, " ".join(words[40:12_040])), (5, "of the"), (6, None)]
    changed = words[10:13] + ["x"] + words[14:18], words[20:22] + ["x"] + words[23:26] + ["y"] + words[27:30]
    docs = [(1, "so " + items[0][1] + " end"), (2, " ".join(changed[0])), (3, "a b " + " ".join(changed[1])), (4, items[3][1]), (5, "of the people"), (6, None)]
    found = decontamination.benchmark_overlaps(
        spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    ).collect()
    assert sorted((r["doc_id"], r["item_id"], r["equal_words"]) for r in found) == [(1, 1, 5), (2, 2, 7), (3, 3, 8), (4, 4, 12_000)]


def test_quality_keeps_extra_columns(spark):
    docs = spark.createDataFrame([(1, "a b c\na b c", 7, 8, 9)], "doc_id long, text string, lines int, words int, windows int")
    row = quality.text_statistics(docs).first()
    assert (row["lines"], row["words"], row["windows"], row["n_dup_lines"], row["n_words"]) == (7, 8, 9, 1, 6)
    assert quality.text_statistics(docs.select("text")).first()["n_words"] == 6


def test_pipeline_keeps_documents_without_labels_and_all_columns(spark):
    docs = spark.createDataFrame([(1, "some words here", None, 1, "x"), (2, "other text there", "en", 2, "y")], "doc_id long, text string, lang string, row int, text_hash string")
    assert corpus_pipeline.keep_known_languages(spark, docs, "").count() == 2
    kept = corpus_pipeline.keep_one_of_each(spark, docs, "")
    assert kept.columns == docs.columns and kept.count() == 2
