"""Shared pieces of the streaming jobs: file sources and idempotent batch outputs.

Every job reads a landing folder of Parquet files with a declared schema and
handles each micro-batch with ``foreachBatch``. A batch writes its output to
``<table>/batch_id=<n>`` with overwrite, so a batch replayed after a restart
replaces its own earlier attempt instead of adding rows; the checkpoint makes
a restart resume after the last committed batch. Readers merge the batch
folders into the current state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery


def file_stream(spark: SparkSession, source_dir: str, schema: T.StructType, files_per_batch: int | None = None) -> DataFrame:
    """A streaming DataFrame over Parquet files landing in ``source_dir``."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def batch_path(table_dir: str, batch_id: int) -> str:
    """Folder of one micro-batch's output."""
    return f"{table_dir}/batch_id={batch_id}"


def start(stream: DataFrame, handler, checkpoint_dir: str, available_now: bool = True, name: str | None = None) -> StreamingQuery:
    """Start ``handler(batch_df, batch_id)`` on ``stream`` with a checkpoint.

    With ``available_now`` the query processes what has landed and stops,
    which suits scheduled runs; otherwise it keeps polling.
    """
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint_dir)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()
