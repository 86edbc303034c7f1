"""Image files: ``.npy`` export of byte images and reading a folder of them back."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from terrapix.functions.ids import file_stem
from terrapix.operators import image_kernels as K
from terrapix.operators.arrow import map_in_arrow
from terrapix.sources.filesystem import open_filesystem

WRITTEN = T.StructType([T.StructField("file", T.StringType()), T.StructField("bytes", T.LongType())])
READ = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("height", T.IntegerType()),
        T.StructField("width", T.IntegerType()),
        T.StructField("channels", T.IntegerType()),
        T.StructField("pixels", T.BinaryType()),
        T.StructField("reason", T.StringType()),
    ]
)


def write_npy(images: DataFrame, root: str, folder_cols=("country", "year"), name_col: str = "cluster_id") -> DataFrame:
    """Write one ``<name>.npy`` per image under ``root/<col>=<value>/...`` from the executors.

    ``images`` has ``height``, ``width``, ``channels`` and ``pixels``. Files
    go through Arrow's filesystem layer, so the root may be a local, HDFS or
    object-store URI; a retried task rewrites the same files. Returns one row
    per written file with its size.
    """
    folder_cols = list(folder_cols)
    cols = [*folder_cols, name_col, "height", "width", "channels", "pixels"]

    def run(batches):
        fs, base = open_filesystem(root)
        for b in batches:
            rows = b.select(cols).to_pylist()
            files, sizes = [], []
            for r in rows:
                folder = "/".join(f"{c}={r[c]}" for c in folder_cols)
                target = f"{base}/{folder}/{r[name_col]}.npy" if folder else f"{base}/{r[name_col]}.npy"
                fs.create_dir(target.rsplit("/", 1)[0], recursive=True)
                arr = np.frombuffer(r["pixels"], dtype=np.uint8).reshape(r["height"], r["width"], r["channels"])
                content = K.npy_bytes(arr)
                with fs.open_output_stream(target) as out:
                    out.write(content)
                files.append(target)
                sizes.append(len(content))
            yield pa.RecordBatch.from_arrays([pa.array(files, pa.string()), pa.array(sizes, pa.int64())], names=["file", "bytes"])

    return map_in_arrow(images.select(*cols), run, WRITTEN)


def read_npy_images(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Read every ``.npy`` file under ``root`` into ``(cluster_id, height, width, channels, pixels)``.

    ``cluster_id`` is the file name up to its first dot. Files that are not a
    three-axis byte array go to the second result with a ``reason``.
    """
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.npy")
        .load(root)
        .select("path", "content")
    )

    def run(batches):
        for b in batches:
            paths = b.column("path").to_pylist()
            contents = b.column("content").to_pylist()
            hs, ws, cs, px, why = [], [], [], [], []
            for content in contents:
                try:
                    arr = K.load_npy(content)
                    ok = arr.ndim == 3 and arr.dtype == np.uint8
                    reason = None if ok else f"not a 3-axis byte array: {arr.dtype} {arr.shape}"
                except Exception as exc:
                    ok, reason = False, f"unreadable: {type(exc).__name__}"
                if ok:
                    hs.append(arr.shape[0]), ws.append(arr.shape[1]), cs.append(arr.shape[2])
                    px.append(np.ascontiguousarray(arr).tobytes()), why.append(None)
                else:
                    hs.append(None), ws.append(None), cs.append(None), px.append(None), why.append(reason)
            yield pa.RecordBatch.from_arrays(
                [pa.array(paths, pa.string()), pa.array(hs, pa.int32()), pa.array(ws, pa.int32()),
                 pa.array(cs, pa.int32()), pa.array(px, pa.binary()), pa.array(why, pa.string())],
                names=[f.name for f in READ.fields],
            )

    parsed = map_in_arrow(files, run, READ).withColumn("cluster_id", file_stem("path"))
    good = parsed.filter(F.col("reason").isNull()).select("cluster_id", "height", "width", "channels", "pixels")
    bad = parsed.filter(F.col("reason").isNotNull()).select("path", "cluster_id", "reason")
    return good, bad


def load_arrays(files: DataFrame, loader, transform=None) -> DataFrame:
    """Apply the caller's functions to image files: adds ``shape`` and ``values`` (row-major) in place of ``content``.

    ``loader`` turns a file's bytes into a NumPy array, and ``transform`` that
    array into the one to train on. Workers must be able to import both.
    """
    others = [c for c in files.columns if c != "content"]

    def run(batches):
        for batch in batches:
            for i in range(len(batch)):
                array = loader(batch.column(len(others))[i].as_py())
                array = np.asarray(array if transform is None else transform(array), np.float32)
                made = [pa.array([list(array.shape)], pa.list_(pa.int32())), pa.array([array.ravel()], pa.list_(pa.float32()))]
                row = batch.slice(i, 1)
                yield pa.RecordBatch.from_arrays([*row.columns[:-1], *made], [*others, "shape", "values"])

    rows = files.select(*others, "content")
    added = [T.StructField("shape", T.ArrayType(T.IntegerType())), T.StructField("values", T.ArrayType(T.FloatType()))]
    return map_in_arrow(rows, run, T.StructType([*rows.schema[: len(others)], *added]))
