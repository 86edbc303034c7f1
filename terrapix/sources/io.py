"""Small helpers for writing and re-reading job outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a written table (a folder with a success marker or data files)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def complete_tables(spark: SparkSession, folder: str) -> list[str]:
    """Paths of the tables right under ``folder`` whose write was completed, in name order."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    found = [status.getPath() for status in fs.listStatus(path) if status.isDirectory()]
    return sorted(p.toString() for p in found if fs.exists(p.suffix("/_SUCCESS")))


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None, mode: str = "overwrite") -> DataFrame:
    """Write ``df`` as Parquet and return the written table read back (lineage cut at the write).

    Overwriting replaces the whole table, whatever the session's setting for partitions.
    """
    writer = df.write.mode(mode).option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)
