"""Finding credentials in texts with one automaton for all rules.

All rules are compiled into one minimal deterministic automaton that reads a
text once, backwards, and reports where a match of each rule begins. Reading
backwards makes every reported position a true beginning, so the leftmost
matches follow without trying each rule at each byte. From a beginning the
rule's own automata give the longest match.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from operator import length_hint

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from terrapix.llm.automaton import Automaton, Repeat, Sequence, parse, reverse
from terrapix.operators.arrow import map_in_arrow
from terrapix.session import table_path


@dataclass(frozen=True)
class Rule:
    """A secret is ``lead`` followed by at least ``least`` bytes of the class ``value``.

    Matches do not overlap; a match with a shorter value is passed over and dropped.
    """

    kind: str
    lead: str
    value: str
    least: int
    ignore_case: bool = False  # in the lead


RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?""", "[A-Za-z0-9+/_.=-]", 8, True),
    Rule("access", "AKIA", "[A-Z0-9]", 12),
    Rule("hex", "", "[0-9a-f]", 32),
    Rule("github", "gh[oprsu]_", "[A-Za-z0-9]", 36),
    Rule("slack", "xox[aboprs]-", "[A-Za-z0-9-]", 20),
    Rule("google", "AIza", "[A-Za-z0-9_-]", 35),
    Rule("payment", "[rs]k_live_", "[A-Za-z0-9]", 16),
    Rule("private_key", "-----BEGIN ([A-Z]+ )*PRIVATE KEY-----", r"[A-Za-z0-9+/=\x20\x0a\x0d]", 64),
)


@cache
def _compiled(rules: tuple[Rule, ...]):
    leads = [parse(r.lead, r.ignore_case) for r in rules]
    values = [parse(r.value) for r in rules]
    # Without a lead, a beginning is reported only where the value is long enough.
    seen = [Sequence((lead, Repeat(v, 1 if r.lead else r.least, 1 if r.lead else r.least))) for r, lead, v in zip(rules, leads, values)]
    starts = Automaton([reverse(tree) for tree in seen], anywhere=True)
    return starts, [(Automaton([lead]), Automaton([Repeat(v, 0, None)])) for lead, v in zip(leads, values)]


def find_secrets(text: str, rules: tuple[Rule, ...] = RULES) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of every secret in code points, ordered by start, then by rule."""
    starts, parts = _compiled(rules)
    data = text.encode()
    state, moves, accepting, hits = starts.start, starts.moves, starts.accepting, []
    backwards = reversed(data)
    for byte in backwards:
        state = moves[state + byte]
        if state >= accepting:
            hits.append((length_hint(backwards), starts.matches[state]))
    if not hits:
        return []
    found, passed = [], [0] * len(rules)
    for start, matching in reversed(hits):
        for i, rule in enumerate(rules):
            if matching >> i & 1 and start >= passed[i]:
                lead, value = parts[i]
                value_start = lead.longest(data, start)
                passed[i] = value.longest(data, value_start)
                if passed[i] - value_start >= rule.least:
                    found.append((start, i, passed[i]))
    spans, chars, at = [], 0, 0
    for start, i, end in sorted(found):
        chars += len(data[at:start].decode())
        at = start
        spans.append((rules[i].kind, chars, chars + len(data[start:end].decode())))
    return spans


_SPANS = T.ArrayType(T.StructType().add("kind", "string").add("start", "long").add("end", "long"))
_ARROW_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


def secret_spans(docs: DataFrame, key: str = "doc_id", text: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``key`` and ``secrets`` (an array of kind, start, end in code points) for every row; null texts have none."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [
                [{"kind": k, "start": a, "end": b} for k, a, b in find_secrets(t.as_py() or "", rules)] for t in batch.column(1)
            ]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, _ARROW_SPANS)], ["key", "secrets"])

    kept = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    schema = T.StructType([kept.schema["key"], T.StructField("secrets", _SPANS)])
    return map_in_arrow(kept, scan, schema).withColumnRenamed("key", key)


def redact(text: str, rules: tuple[Rule, ...] = RULES) -> str:
    """The text with every secret, or run of overlapping ones, replaced by ``[kind]`` of its first."""
    parts, at = [], 0
    for kind, start, end in find_secrets(text, rules):
        if start >= at:
            parts += [text[at:start], f"[{kind}]"]
        at = max(at, end)
    return "".join(parts) + text[at:]


def redact_secrets(docs: DataFrame, text: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """All rows and columns of ``docs``, with the secrets in ``text`` replaced; null stays null."""

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index(text)
            texts = [None if (t := value.as_py()) is None else redact(t, rules) for value in batch.column(at)]
            columns = list(batch.columns)
            columns[at] = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays(columns, batch.schema.names)

    return map_in_arrow(docs, rewrite, docs.schema)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts of the common kinds and all spans as ``kind:start:end``."""
    found = secret_spans(spark.read.parquet(table_path(data_dir, "documents")))

    def count(kind: str):
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def listed(spans):
        return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))

    base = ("assign", "access", "hex")
    return found.select(
        "doc_id",
        *map(count, base),
        F.sha2(listed(F.filter("secrets", lambda s: s["kind"].isin(*base))), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"),
    )
