"""Language identification by compression.

A text compresses best after text of its own language. Each language has a
zstandard dictionary of raw training text; a text is compressed once with each
and takes the language that gives the fewest bytes. Case is ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from terrapix.operators.arrow import map_in_arrow
from terrapix.session import table_path

SAMPLE_TEXTS = 200  # training texts per language, drawn at random
SAMPLE_CHARS = 4_000  # read from each of them
DICTIONARY_BYTES = 110_000
BLOCK_BYTES = 8_000  # compressed separately, so that long texts don't become their own dictionary
LEVEL = 6  # the fastest that indexes every position of a dictionary
LEAST_SCORE = 0.75
FULL_WEIGHT = 130  # compressed bytes up to which each byte saved counts in full; larger texts are judged by the share saved
UNDETERMINED = "und"


def train_dictionaries(labelled: DataFrame, text: str = "text", lang: str = "lang") -> dict[str, bytes]:
    """Raw training text per language from rows that have both a text and a language.

    Reads a random sample of about SAMPLE_TEXTS rows per language, whatever the table's size.
    """
    known = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where("lang IS NOT NULL AND length(text) > 0")
    share = known.groupBy("lang").agg((SAMPLE_TEXTS / F.count("*")).alias("share"))
    sample = known.join(F.broadcast(share), "lang").where(F.rand(17) < F.col("share"))  # one row per language
    texts: dict[str, list[str]] = {}
    for row in sample.select("lang", F.lower(F.substring("text", 1, SAMPLE_CHARS)).alias("text")).distinct().orderBy("lang", "text").collect():
        texts.setdefault(row["lang"], []).append(row["text"])
    # An even part of every text, up to the dictionary's size.
    return {
        name: b"\n".join(t.encode()[: max(200, DICTIONARY_BYTES // len(found))] for t in found)[:DICTIONARY_BYTES]
        for name, found in texts.items()
    }


class LanguageModel:
    """Compressors of all languages."""

    def __init__(self, dictionaries: dict[str, bytes]) -> None:
        self.compressors = {}
        for name, data in sorted(dictionaries.items()):
            content = zstandard.ZstdCompressionDict(data, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            content.precompute_compress(level=LEVEL)
            self.compressors[name] = zstandard.ZstdCompressor(
                level=LEVEL, dict_data=content, write_content_size=False, write_dict_id=False
            )

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language and a score from 0 to 1.

        Each byte saved against another language doubles the odds, or in long
        texts each FULL_WEIGHT-th of the compressed size: chance differences
        between languages grow with the text, so a few bytes say nothing there.
        """
        if not text or not self.compressors or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        data = text.lower().encode()
        blocks = [data[i : i + BLOCK_BYTES] for i in range(0, len(data), BLOCK_BYTES)]
        sizes = {name: sum(len(c.compress(b)) for b in blocks) for name, c in self.compressors.items()}
        best = min(sizes, key=sizes.get)  # the first in the alphabet on a tie
        weight = min(1, FULL_WEIGHT / sizes[best])
        return best, 1 / sum(2.0 ** max(weight * (sizes[best] - size), -1000) for size in sizes.values())


def identify_languages(docs: DataFrame, dictionaries: dict[str, bytes], text: str = "text") -> DataFrame:
    """All rows and columns of ``docs`` with ``lang_pred``, ``score`` and ``accepted``.

    A text is rejected when the margin over the other languages is narrow (two
    bytes or more are needed, and over one percent of the compressed size); it
    still names the best language. Texts that
    are null or have no letter get ``und``, score 0, and are rejected. The three
    columns replace any of the same names.
    """
    shared = docs.sparkSession.sparkContext.broadcast(dictionaries)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = LanguageModel(shared.value)
        for batch in batches:
            found = [model.predict(t.as_py()) for t in batch.column(batch.schema.get_field_index(text))]
            langs, scores = pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())
            accepted = pa.array([f[1] >= LEAST_SCORE for f in found])
            yield pa.RecordBatch.from_arrays([*batch.columns, langs, scores, accepted], [*batch.schema.names, *added.names])

    added = T.StructType().add("lang_pred", "string").add("score", "double").add("accepted", "boolean")
    kept = docs.drop(*(c for c in added.names if c != text))
    return map_in_arrow(kept, predict, T.StructType([*kept.schema, *added]))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of them, chosen by id, is held out from training."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    dictionaries = train_dictionaries(docs.where(~held_out))
    found = identify_languages(docs.select("doc_id", "text"), dictionaries)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted")
