"""Formatting conversations into training windows of a limited number of tokens.

Prefix sums of the turns' tokens place every turn: a conversation is cut at
multiples of the room that a window has for new turns, and a turn that
crosses a cut has a window of its own. A turn's window thus follows from its
own sum, so long conversations are formatted in parallel. Each window repeats
the system turn and as much of the preceding turns as the history allows, and
only new assistant turns count towards the loss.

A formatted turn is ``<|turn|>role<|text|>text<|end|>``, with ``<|context|>``
in front of repeated ones. A ``<|`` inside a role or a text becomes ``<\\|``,
and one that already has backslashes gets one more, so texts never hold a
control string and are read back exactly.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from terrapix.llm.bpe import read_ranks
from terrapix.llm.ordering import add_running_totals
from terrapix.llm.pretokens import SPLIT_PATTERN
from terrapix.operators.arrow import map_in_arrow

BUDGET = 2048  # tokens in a window
HISTORY = 512  # of them for repeated turns
MARKS = 12  # tokens counted for the control strings of a turn

_turn = re.compile(r"<\|(turn|context)\|>(.*?)<\|text\|>(.*?)<\|end\|>", re.DOTALL)


def escape(text: str) -> str:
    """The text without control strings."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    """The text that ``escape`` was given."""
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def format_window(context: list[dict], turns: list[dict]) -> tuple[str, list[dict]]:
    """The formatted window, and the spans of text under the loss mask (start, end in code points)."""
    parts, masked, length = [], [], 0
    for mark, turn in [*(("context", t) for t in context), *(("turn", t) for t in turns)]:
        role, text = turn["role"] or "", escape(turn["text"] or "")
        head = f"<|{mark}|>{escape(role)}<|text|>"
        if mark == "turn" and role == "assistant":
            masked.append({"start": length + len(head), "end": length + len(head) + len(text)})
        parts += [head, text, "<|end|>"]
        length += len(head) + len(text) + len("<|end|>")
    return "".join(parts), masked


def read_window(window: str) -> list[tuple[str, str]]:
    """Role and text of the new turns in a formatted window."""
    return [(unescape(role), unescape(text)) for mark, role, text in _turn.findall(window) if mark == "turn"]


def _context(turns: list[dict], system: dict | None, new: list[dict], budget: int, history: int) -> list[dict]:
    """The system turn and the last earlier turns, as far as the new turns leave room for them."""
    first, free, context = new[0]["start"], budget - sum(t["tokens"] for t in new), []
    repeated = [{"role": "system", "text": system["text"]}] if system and first > 0 and system["tokens"] <= free else []
    free = min(history, free - (system["tokens"] if repeated else 0))
    for turn in reversed([t for t in turns if t["start"] < first and not (system and t["start"] == 0)]):
        free -= turn["tokens"]
        if free < 0:
            break
        context.insert(0, turn)
    return repeated + context


def _format(budget: int, history: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for group in batch.to_pylist():
                windows: dict[int, list[dict]] = {}
                for turn in group["turns"]:
                    if not turn["earlier"]:
                        windows.setdefault(turn["late"], []).append(turn)
                for late, new in sorted(windows.items()):
                    context = _context(group["turns"], group["system"], new, budget, history)
                    rows.append((group["conversation"], 2 * group["cell"] + late, *format_window(context, new)))
            columns = list(zip(*rows)) if rows else [()] * 4
            spans = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            types = (pa.int64(), pa.int64(), pa.string(), spans)
            names = ["conversation", "window", "formatted", "loss"]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    return run


def chat_windows(turns: DataFrame, rank_path: str, budget: int = BUDGET, history: int = HISTORY) -> DataFrame:
    """Training windows of all conversations (columns ``conv_id``, ``turn``, ``role``, ``text``).

    Returns ``conv_id``, ``window`` (ascending in the order of turns),
    ``formatted`` and ``loss`` (spans of ``formatted`` that are trained on).
    Every turn is new in exactly one window and never cut. No window has more
    tokens than the budget, unless a single turn does. Turns without a
    conversation form one of their own. Turns go by number, unnumbered ones last;
    those with equal numbers go by role and text. Null roles and texts count as
    empty; other columns are ignored. A system turn counts as one only at the
    beginning of a conversation.
    """
    spark = turns.sparkSession
    ranks = spark.sparkContext.broadcast(read_ranks(rank_path))  # as large as the vocabulary

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import tiktoken

        bpe = tiktoken.Encoding("chat", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks.value, special_tokens={})
        for batch in batches:
            tokens = [len(bpe.encode_ordinary(escape(t.as_py() or ""))) + MARKS for t in batch.column(3)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(tokens, pa.int64())], [*batch.schema.names, "tokens"])

    rows = turns.select(
        F.col("conv_id").cast("long").alias("conversation"), F.col("turn").cast("long").alias("turn"),
        F.col("role").cast("string").alias("role"), F.col("text").cast("string").alias("text"),
    )
    counted = map_in_arrow(rows, count, T.StructType([*rows.schema, T.StructField("tokens", T.LongType())]))
    order = [F.col("conversation"), F.col("turn").isNull(), F.col("turn"), F.col("role"), F.col("text")]
    summed = add_running_totals(counted, order, {"before": F.col("tokens")})
    opening = F.struct("before", "role", "text", "tokens")
    conversations = summed.groupBy("conversation").agg(F.min(opening).alias("opening"))
    system = F.when(F.col("opening.role") == "system", F.struct("opening.text", "opening.tokens"))
    # A long system turn leaves a quarter of the budget to new turns.
    history = min(history, budget // 4)
    room = F.greatest(F.lit(budget - history) - F.coalesce(system["tokens"], F.lit(0)), F.lit(budget // 4))
    opened = conversations.select(F.col("conversation").alias("of"), F.col("opening.before").alias("origin"), system.alias("system"), room.alias("room"))
    placed = (
        summed.join(opened, F.col("conversation").eqNullSafe(F.col("of"))).drop("of")
        .withColumn("start", F.col("before") - F.col("origin"))
        .withColumn("cell", F.expr("start div room"))
        .withColumn("until", (F.col("cell") + 1) * F.col("room"))
        # A turn that crosses into the next cell begins its window, if what lies before it fits in place of history.
        .withColumn("crosses", F.expr("start + tokens > until"))
        .withColumn("begins", F.expr(f"crosses AND until - start <= {history} AND start + tokens <= until + room"))
        .withColumn("late", F.expr("int(crosses AND NOT begins)"))
        .withColumn("cell", F.expr("cell + int(begins)"))
    )
    # The next cell repeats what ends the one before it.
    near_end = F.col("begins") | (F.col("start") >= F.col("until") - 2 * history)
    cells = placed.withColumn("into", F.explode(F.when(near_end, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0))))).groupBy(
        "conversation", (F.col("cell") + F.col("into")).alias("cell")
    ).agg(
        F.sort_array(F.collect_list(F.struct("start", (F.col("into") == 1).alias("earlier"), "late", "role", "text", "tokens"))).alias("turns"),
        F.first("system").alias("system"),
    )
    windows = map_in_arrow(
        cells.select("conversation", "cell", "turns", "system"), _format(budget, history),
        "conversation long, window long, formatted string, loss array<struct<start long, end long>>",
    )
    return windows.withColumnRenamed("conversation", "conv_id")


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Totals of each conversation, whose windows follow each other; only the totals are held."""
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    current, state = None, None

    def result() -> pa.RecordBatch:
        n, turns, chars, loss, formatted = state
        return pa.RecordBatch.from_pydict(dict(zip(names, ([v] for v in (current, n, turns.hexdigest(), chars, loss.hexdigest(), formatted)))))

    for batch in batches:
        done = []
        for row in batch.to_pylist():
            if state is None or row["conv_id"] != current:
                if state is not None:
                    done.append(result())
                current, state = row["conv_id"], [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
            for role, text in read_window(row["formatted"]):
                state[0] += 1
                state[1].update(f"{role}\n{text}\n".encode())
            for span in row["loss"]:
                text = unescape(row["formatted"][span["start"] : span["end"]])
                state[2] += len(text)
                state[3].update(text.encode())
            state[4] += len(row["formatted"])
        if done:
            yield pa.Table.from_batches(done).combine_chunks().to_batches()[0]
    if state is not None:
        yield result()


def conversation_digests(turns: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """Format all conversations and read them back: counts and digests of all turns and of the text under the loss mask."""
    rank_path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    windows = chat_windows(turns, rank_path)
    ordered = windows.repartition("conv_id").sortWithinPartitions("conv_id", "window")
    schema = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return map_in_arrow(ordered, _digests, schema)
