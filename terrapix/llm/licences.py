"""Licences stated in texts: notice phrases, and expressions after an identifier tag.

One Aho-Corasick automaton finds all phrases and tags in a text's words. An
expression such as ``(MIT OR GPL-2.0-only WITH Classpath-exception-2.0)`` is
evaluated with the shunting-yard algorithm: of alternatives the one that
restricts least counts, of joined licences the one that restricts most, and an
exception halves the restriction.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrapix.operators.arrow import map_in_arrow
from terrapix.session import table_path

# How much each licence restricts the use of a text, from 0 to 1.
RESTRICTION = {
    "0bsd": 0.0, "cc0": 0.0, "unlicense": 0.0,
    "apache": 0.1, "bsd": 0.1, "bsl": 0.1, "cc-by": 0.1, "isc": 0.1, "mit": 0.1, "psf": 0.1, "zlib": 0.1,
    "cc-by-sa": 0.4, "epl": 0.4, "lgpl": 0.4, "mpl": 0.4,
    "gpl": 0.6, "agpl": 0.8,
    "cc-by-nc": 0.9, "cc-by-nd": 0.9, "proprietary": 1.0,
}
COMMON_NOTICES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
NOTICES = COMMON_NOTICES | {
    "affero general public license": "agpl",
    "all rights reserved": "proprietary",
    "boost software license": "bsl",
    "bsd license": "bsd",
    "cc by": "cc-by",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "cc by sa": "cc-by-sa",
    "eclipse public license": "epl",
    "isc license": "isc",
    "lesser general public license": "lgpl",
    "mozilla public license": "mpl",
    "permission is hereby granted free of charge": "mit",
    "redistribution and use in source and binary forms": "bsd",
}
TAGS = ("license", "licence", "license expression", "spdx license identifier")

_SEPARATORS = bytes(32 if b < 0x30 or 0x3A <= b <= 0x60 or 0x7B <= b <= 0x7F else b for b in range(256))
_word = re.compile(rb"[^ ]+")
_assigned = re.compile(rb"""["']?[ \t]*[:=][ \t]*["']?""")
_token = re.compile(rb"[ \t]*([()/]|[a-z0-9][a-z0-9.+-]*)")
_PRECEDENCE = {"or": 1, "and": 2, "with": 3}


@cache
def _phrases():
    import ahocorasick

    automaton = ahocorasick.Automaton()
    for phrase in dict.fromkeys([*NOTICES, *TAGS]):
        automaton.add_word(f" {phrase} ", (phrase, phrase.count(" ") + 1))
    automaton.make_automaton()
    return automaton


def licence_of(identifier: str) -> str | None:
    """The licence family of an identifier like ``gpl-2.0-only``, ``apache2`` or ``gplv3+``."""
    for end in range(len(identifier), 1, -1):
        if identifier[:end] in RESTRICTION and not re.match("v?[a-z]", identifier[end:].removeprefix("v")):
            return identifier[:end]
    return None


def read_expression(text: bytes, at: int) -> list[str]:
    """The tokens of the longest well-formed expression in lower-case ``text`` from ``at`` on.

    ``/`` counts as ``or``. The expression ends before the first token that
    can't continue it; brackets that stay open are closed at its end.
    """
    tokens: list[str] = []
    complete, open_brackets, operand = 0, 0, True
    while found := _token.match(text, at):
        token, at = found[1].decode(), found.end()
        token = "or" if token == "/" else token.rstrip(".")
        if operand and token == "(" and tokens[-1:] != ["with"]:
            open_brackets += 1
        elif operand and ("exception" in token if tokens[-1:] == ["with"] else licence_of(token)):
            operand = False
        elif not operand and token == ")" and open_brackets:
            open_brackets -= 1
        elif not operand and token in _PRECEDENCE and (token != "with" or licence_of(tokens[-1])):
            operand = True
        else:
            break
        tokens.append(token)
        if not operand:
            complete = len(tokens)
    tokens = tokens[:complete]
    return tokens + [")"] * (tokens.count("(") - tokens.count(")"))


def evaluate(tokens: list[str]) -> float:
    """The restriction that follows from a well-formed expression."""
    values: list[float] = []
    operators: list[str] = []

    def apply() -> None:
        operator, right, left = operators.pop(), values.pop(), values.pop()
        values.append(left / 2 if operator == "with" else min(left, right) if operator == "or" else max(left, right))

    for token in tokens:
        if token == "(":
            operators.append(token)
        elif token == ")":
            while operators[-1] != "(":
                apply()
            operators.pop()
        elif token in _PRECEDENCE:
            while operators and _PRECEDENCE.get(operators[-1], 0) >= _PRECEDENCE[token]:
                apply()
            operators.append(token)
        else:
            values.append(RESTRICTION.get(licence_of(token) or "", 0.0))  # an exception has no value of its own
    while operators:
        apply()
    return values[0]


def find_licences(text: str) -> tuple[int, list[dict], list[dict]]:
    """The number of words, all notices and all expressions of one text.

    A notice has its ``phrase``, ``licence`` and the number of its first
    ``word``. An expression has its ``tokens``, the distinct ``licences`` in it,
    its ``restriction`` and the ``word`` after its tag.
    """
    lower = text.encode().lower()  # of bytes, only A-Z change
    spaced = lower.translate(_SEPARATORS)
    words = spaced.split()
    notices, tags, at, count = [], [], 0, 0
    joined = f" {b' '.join(words).decode('latin-1')} "
    for end, (phrase, length) in _phrases().iter(joined):
        count, at = count + joined.count(" ", at, end), end
        if phrase in NOTICES:
            notices.append({"phrase": phrase, "licence": NOTICES[phrase], "word": count - length})
        if phrase in TAGS:
            tags.append(count)
    expressions = []
    if tags:
        ends = [found.end() for found in _word.finditer(spaced)]
        for word in dict.fromkeys(tags):
            if (begins := _assigned.match(lower, ends[word - 1])) and (tokens := read_expression(lower, begins.end())):
                licences = sorted({family for token in tokens if (family := licence_of(token))})
                expressions.append({"tokens": tokens, "licences": licences, "restriction": evaluate(tokens), "word": word})
    return len(words), notices, expressions


_FOUND = (
    "n_words long, notices array<struct<phrase: string, licence: string, word: long>>, "
    "expressions array<struct<tokens: array<string>, licences: array<string>, restriction: double, word: long>>"
)
_ARROW_FOUND = [
    pa.int64(),
    pa.list_(pa.struct([("phrase", pa.string()), ("licence", pa.string()), ("word", pa.int64())])),
    pa.list_(
        pa.struct([("tokens", pa.list_(pa.string())), ("licences", pa.list_(pa.string())), ("restriction", pa.float64()), ("word", pa.int64())])
    ),
]


def scan_licences(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``n_words``, ``notices`` and ``expressions`` of every row (see ``find_licences``).

    A null text counts as empty and has no words. Rows with equal or null keys
    stay as they are, and other columns are ignored.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(zip(*(find_licences(value.as_py() or "") for value in batch.column(1)))) or [()] * 3
            columns = [pa.array(values, kind) for values, kind in zip(found, _ARROW_FOUND)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["key", "n_words", "notices", "expressions"])

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    key_type = rows.schema["key"].dataType.simpleString()
    return map_in_arrow(rows, scan, f"key {key_type}, {_FOUND}").withColumnRenamed("key", key)


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences of every document: the common notices with their places, all licences, and how much they restrict use.

    ``score`` is the greatest restriction stated, 0 where none is.
    """
    found = scan_licences(spark.read.parquet(table_path(data_dir, "documents")))
    common = F.filter("notices", lambda n: n["phrase"].isin(*COMMON_NOTICES))
    found = found.withColumn("common", common)

    def listed(licences):
        return F.array_join(F.array_sort(F.array_distinct(licences)), ",")

    table = F.create_map(*(F.lit(v) for pair in RESTRICTION.items() for v in pair))
    stated = F.concat(F.transform("notices", lambda n: table[n["licence"]]), F.col("expressions.restriction"), F.array(F.lit(0.0)))
    return found.select(
        "doc_id",
        "n_words",
        F.size("common").cast("long").alias("n_base"),
        F.array_min("common.word").alias("first_word"),
        F.array_max("common.word").alias("last_word"),
        listed(F.col("common.licence")).alias("base_labels"),
        listed(F.concat("notices.licence", F.flatten("expressions.licences"))).alias("labels"),
        F.array_max(stated).alias("score"),
    )
