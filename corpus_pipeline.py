"""Clean a corpus for language-model training and encode what remains.

The stages run in order, each on all documents that the one before it kept,
and each result is written and read back, so that a stage never repeats the
work of earlier ones:

1. drop documents whose language cannot be told;
2. keep one document of each group of near duplicates;
3. drop documents that contain benchmark items;
4. replace secrets in the texts;
5. encode the texts as token ids.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrapix.llm.bpe import encode_texts
from terrapix.llm.decontamination import benchmark_overlaps
from terrapix.llm.language import identify_languages, train_dictionaries
from terrapix.llm.secrets import redact_secrets
from terrapix.llm.simhash import near_duplicates
from terrapix.session import table_path, work_dir
from terrapix.sources.io import write_parquet


def _unused(docs: DataFrame, name: str) -> str:
    """``name``, with underscores in front until no column has it."""
    return _unused(docs, f"_{name}") if name in docs.columns else name


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language is clear; the given languages only serve for training.

    Where documents of fewer than two languages are labelled there is nothing
    to compare, and all documents stay.
    """
    dictionaries = train_dictionaries(docs)
    if len(dictionaries) < 2:
        return docs
    found = identify_languages(docs, dictionaries)
    return found.where("accepted").select(*docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the least id of each group of near duplicates.

    Rows are told apart by a number of their own, as ids may repeat or be null.
    A null id comes after all others, and of equal ids the first row stays.
    """
    row = _unused(docs, "row")
    numbered = write_parquet(docs.withColumn(row, F.monotonically_increasing_id()), work_dir(spark, "numbered-documents"))
    groups = near_duplicates(numbered, row).join(numbered.select(row, "doc_id"), row)
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", row))
    kept = groups.groupBy("component_id").agg(first.alias("first")).select(f"first.{row}")
    return numbered.join(kept, row, "left_semi").drop(row)


def drop_benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without any benchmark item; they are told apart by their text, as ids may repeat or be null."""
    key = _unused(docs, "text_hash")
    hashed = docs.withColumn(key, F.xxhash64("text"))
    overlaps = benchmark_overlaps(hashed, spark.read.parquet(table_path(sf_dir, "benchmark")), key=key)
    return hashed.join(overlaps.select(key).distinct(), key, "left_anti").drop(key)


def replace_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with their secrets replaced by the kind of secret and their length brought up to date."""
    return redact_secrets(docs).withColumn("n_chars", F.length("text").cast("long"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document."""
    return encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


STAGES = [
    ("language identification", keep_known_languages),
    ("near duplicates", keep_one_of_each),
    ("benchmark decontamination", drop_benchmark_items),
    ("secrets", replace_secrets),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = write_parquet(stage(spark, docs, sf_dir), work_dir(spark, name.replace(" ", "-")))
    return docs
