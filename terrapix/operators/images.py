"""Image-table jobs: byte images from bands, model tensors, augmentation and attention masks.

Each job maps Arrow batches of images with NumPy through ``mapInArrow``; no
job shuffles or explodes pixels. Batches are cut so that results stay within
tens of megabytes at a time.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from terrapix.operators import image_kernels as K
from terrapix.operators.arrow import map_in_arrow, parts, slices
from terrapix.sources.networks import load_network, read_network

def _fields(df: DataFrame, names) -> list[T.StructField]:
    by_name = {f.name: f for f in df.schema.fields}
    return [by_name[n] for n in names]


def compose_images(df: DataFrame, side: int) -> DataFrame:
    """Replace the bands of valid records by RGB bytes.

    ``df`` has ``red``, ``green``, ``blue`` and ``valid``; the other columns
    pass through. Adds ``low``, ``high`` (the min and max over all bands) and
    ``pixels`` (``side x side x 3`` bytes, row-major, R, G, B), null for
    invalid records.
    """
    keep = [c for c in df.columns if c not in ("red", "green", "blue")]
    schema = T.StructType(
        _fields(df, keep)
        + [T.StructField("low", T.DoubleType()), T.StructField("high", T.DoubleType()), T.StructField("pixels", T.BinaryType())]
    )
    full = side * side
    arrow_schema = _arrow_schema(schema)

    def run(batches):
        for b in slices(batches, full * 3 * 8 * 4):
            n = b.num_rows
            valid = np.asarray(b.column("valid").to_numpy(zero_copy_only=False), dtype=bool)
            idx = np.nonzero(valid)[0]
            low = np.full(n, np.nan)
            high = np.full(n, np.nan)
            blobs = [None] * n
            if len(idx):
                take = pa.array(idx)
                bands = [K.list_values(b.column(c).take(take), full) for c in ("red", "green", "blue")]
                pixels, lo, hi = K.compose_rgb(*bands, side)
                low[idx], high[idx] = lo, hi
                for j, i in enumerate(idx):
                    blobs[i] = pixels[j].tobytes()
            cols = [b.column(c) for c in keep]
            cols += [pa.array(low, mask=~valid), pa.array(high, mask=~valid), pa.array(blobs, pa.binary())]
            yield pa.RecordBatch.from_arrays(cols, names=arrow_schema.names)

    return map_in_arrow(df, run, schema)


def _arrow_schema(schema: T.StructType) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema

    return to_arrow_schema(schema)


def _image_array(pixels: pa.Array, heights, widths) -> np.ndarray:
    out = []
    for i in range(len(pixels)):
        blob = pixels[i].as_py()
        out.append(np.frombuffer(blob, dtype=np.uint8).reshape(int(heights[i]), int(widths[i]), 3))
    return out


def to_tensors(images: DataFrame, mode: str = "eval", size: int = 224, keep=("path", "record_no")) -> DataFrame:
    """Model input tensors ``(*keep, shape, values)`` from byte images.

    ``images`` has ``pixels``, ``height`` and ``width``. ``mode="eval"``
    resizes the short side, centre-crops and standardises with the ImageNet
    statistics; ``mode="square"`` resizes to a square and maps to -1..1.
    Values are channel first, then rows, then columns.
    """
    keep = list(keep)
    schema = T.StructType(
        _fields(images, keep)
        + [T.StructField("shape", T.ArrayType(T.IntegerType())), T.StructField("values", T.ArrayType(T.FloatType()))]
    )
    kernel = K.eval_tensor if mode == "eval" else K.square_tensor
    arrow_schema = _arrow_schema(schema)

    def run(batches):
        for b in slices(batches, 3 * size * size * 4 * 2):
            if b.num_rows == 0:
                continue
            h = b.column("height").to_numpy(zero_copy_only=False)
            w = b.column("width").to_numpy(zero_copy_only=False)
            imgs = _image_array(b.column("pixels"), h, w)
            tensors = [kernel(img[None].astype(np.float64), size)[0] for img in imgs]
            stacked = np.stack(tensors)
            shape = pa.array([list(t.shape) for t in tensors], pa.list_(pa.int32()))
            cols = [b.column(c) for c in keep] + [shape, K.float_list_column(stacked)]
            yield pa.RecordBatch.from_arrays(cols, names=arrow_schema.names)

    return map_in_arrow(images.select(*keep, "height", "width", "pixels"), run, schema)


def augment(images: DataFrame, epoch: int, seed: int = 231, size: int = 224, keep=("path", "record_no")) -> DataFrame:
    """Randomly cropped and flipped, standardised tensors for one epoch.

    The generator of each image is seeded from ``seed``, ``epoch`` and the
    image key, so a retried task gives the same tensors.
    """
    keep = list(keep)
    schema = T.StructType(
        _fields(images, keep)
        + [
            T.StructField("epoch", T.IntegerType()),
            T.StructField("shape", T.ArrayType(T.IntegerType())),
            T.StructField("values", T.ArrayType(T.FloatType())),
        ]
    )
    arrow_schema = _arrow_schema(schema)

    def run(batches):
        for b in slices(batches, 3 * size * size * 4 * 2):
            if b.num_rows == 0:
                continue
            h = b.column("height").to_numpy(zero_copy_only=False)
            w = b.column("width").to_numpy(zero_copy_only=False)
            imgs = _image_array(b.column("pixels"), h, w)
            keys = [b.column(c).to_pylist() for c in keep]
            tensors = []
            for i, img in enumerate(imgs):
                rng = K.seeded_rng(seed, epoch, *[k[i] for k in keys])
                tensors.append(K.augment_tensor(img, rng, size))
            stacked = np.stack(tensors)
            shape = pa.array([list(t.shape) for t in tensors], pa.list_(pa.int32()))
            epochs = pa.array(np.full(len(tensors), epoch, dtype=np.int32))
            cols = [b.column(c) for c in keep] + [epochs, shape, K.float_list_column(stacked)]
            yield pa.RecordBatch.from_arrays(cols, names=arrow_schema.names)

    return map_in_arrow(images.select(*keep, "height", "width", "pixels"), run, schema)


def tensors_to_images(tensors: DataFrame, keep=("path", "record_no")) -> DataFrame:
    """Byte images from unit-batch tensors ``[1, c, h, w]`` of values in 0..1.

    Values are multiplied by 255 and truncated to bytes; the batch axis is
    dropped and channels are moved last. Tensors that are not a unit batch of
    three channels give null pixels.
    """
    keep = list(keep)
    schema = T.StructType(
        _fields(tensors, keep)
        + [
            T.StructField("height", T.IntegerType()),
            T.StructField("width", T.IntegerType()),
            T.StructField("channels", T.IntegerType()),
            T.StructField("pixels", T.BinaryType()),
        ]
    )
    arrow_schema = _arrow_schema(schema)

    def run(batches):
        for b in parts(batches, 2):
            shapes = b.column("shape").to_pylist()
            values = b.column("values")
            hs, ws, cs, blobs = [], [], [], []
            for i, shape in enumerate(shapes):
                vals = values[i].values.to_numpy(zero_copy_only=False)
                if shape is None or len(shape) != 4 or shape[0] != 1 or shape[1] != 3 or len(vals) != int(np.prod(shape)):
                    hs.append(None), ws.append(None), cs.append(None), blobs.append(None)
                    continue
                t = vals.reshape(shape)[0]
                img = np.transpose(t * np.float32(255), (1, 2, 0)).astype(np.uint8)
                hs.append(img.shape[0]), ws.append(img.shape[1]), cs.append(3), blobs.append(img.tobytes())
            cols = [b.column(c) for c in keep] + [
                pa.array(hs, pa.int32()), pa.array(ws, pa.int32()), pa.array(cs, pa.int32()), pa.array(blobs, pa.binary())
            ]
            yield pa.RecordBatch.from_arrays(cols, names=arrow_schema.names)

    return map_in_arrow(tensors.select(*keep, "shape", "values"), run, schema)


def unit_tensors(images: DataFrame, keep=("path", "record_no")) -> DataFrame:
    """Unit-batch tensors ``[1, 3, h, w]`` of byte images divided by 255, as a model would take them."""
    keep = list(keep)
    schema = T.StructType(
        _fields(images, keep)
        + [T.StructField("shape", T.ArrayType(T.IntegerType())), T.StructField("values", T.ArrayType(T.FloatType()))]
    )
    arrow_schema = _arrow_schema(schema)

    def run(batches):
        for b in parts(batches, 12):  # numbers of 4 bytes, held three times
            h = b.column("height").to_numpy(zero_copy_only=False)
            w = b.column("width").to_numpy(zero_copy_only=False)
            imgs = _image_array(b.column("pixels"), h, w)
            tensors = [np.transpose(img.astype(np.float32) / np.float32(255), (2, 0, 1))[None] for img in imgs]
            shape = pa.array([list(t.shape) for t in tensors], pa.list_(pa.int32()))
            flat = pa.array(np.concatenate([t.reshape(-1) for t in tensors]), pa.float32())
            offsets = pa.array(np.cumsum([0] + [t.size for t in tensors]).astype(np.int32), pa.int32())
            cols = [b.column(c) for c in keep] + [shape, pa.ListArray.from_arrays(offsets, flat)]
            yield pa.RecordBatch.from_arrays(cols, names=arrow_schema.names)

    return map_in_arrow(images.select(*keep, "height", "width", "pixels"), run, schema)


def rollout(maps: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Attention masks per image and model, and the malformed rows.

    Returns ``(masks, rejects)``: ``masks`` has ``image_name``, ``model``,
    ``grid`` and ``mask`` (grid x grid doubles, row-major); ``rejects`` has
    the rows whose weights do not hold layers x heads x tokens x tokens values
    or whose tokens - 1 is not a square, with ``reason``.
    """
    n = F.col("layers") * F.col("heads") * F.col("tokens") * F.col("tokens")
    grid = F.floor(F.sqrt(F.col("tokens") - 1)).cast("int")
    square = (F.col("tokens") > 1) & (grid * grid == F.col("tokens") - 1)
    complete = F.coalesce(F.size("weights") == n, F.lit(False))  # null weights or sizes are malformed too
    reason = F.when(~complete, F.lit("weights_length")).when(~square, F.lit("tokens_not_square"))
    checked = maps.distinct().withColumn("reason", reason)
    good = checked.filter(F.col("reason").isNull()).withColumn("grid", grid)
    rejects = checked.filter(F.col("reason").isNotNull()).select("image_name", "model", "layers", "heads", "tokens", "reason")
    schema = T.StructType(
        [
            T.StructField("image_name", T.StringType()),
            T.StructField("model", T.StringType()),
            T.StructField("grid", T.IntegerType()),
            T.StructField("mask", T.ArrayType(T.DoubleType())),
        ]
    )
    arrow_schema = _arrow_schema(schema)

    def run(batches):
        for b in batches:
            layers = b.column("layers").to_pylist()
            heads = b.column("heads").to_pylist()
            tokens = b.column("tokens").to_pylist()
            weights = b.column("weights")
            masks = []
            for i in range(b.num_rows):
                w = weights[i].values.to_numpy(zero_copy_only=False)
                masks.append(K.attention_rollout(w, layers[i], heads[i], tokens[i]).tolist())
            yield pa.RecordBatch.from_arrays(
                [b.column("image_name"), b.column("model"), b.column("grid"), pa.array(masks, pa.list_(pa.float64()))],
                names=arrow_schema.names,
            )

    masks = map_in_arrow(good.select("image_name", "model", "layers", "heads", "tokens", "grid", "weights"), run, schema)
    return masks, rejects


def overlay(joined: DataFrame) -> DataFrame:
    """Images scaled by their attention masks, enlarged to the image size.

    ``joined`` has ``image_name``, ``model``, ``grid``, ``mask``, ``height``,
    ``width`` and ``pixels``. The mask is divided by its maximum, resized bilinearly
    and each byte becomes ``floor(mask * byte)``, the same mask for all channels.
    """
    schema = T.StructType([T.StructField(c, T.StringType()) for c in ("image_name", "model")] + [T.StructField("pixels", T.BinaryType())])
    arrow_schema = _arrow_schema(schema)

    def run(batches):
        for b in batches:
            grids = b.column("grid").to_pylist()
            masks = b.column("mask").to_pylist()
            h = b.column("height").to_numpy(zero_copy_only=False)
            w = b.column("width").to_numpy(zero_copy_only=False)
            imgs = _image_array(b.column("pixels"), h, w)
            blobs = []
            for i, img in enumerate(imgs):
                m = np.asarray(masks[i], dtype=np.float64).reshape(grids[i], grids[i])
                top = m.max()
                m = m / top if top > 0 else m
                big = K.resize(m[None, :, :, None], img.shape[0], img.shape[1])[0, :, :, 0]
                out = np.floor(big[:, :, None] * img.astype(np.float64))
                blobs.append(np.clip(out, 0, 255).astype(np.uint8).tobytes())
            yield pa.RecordBatch.from_arrays([b.column("image_name"), b.column("model"), pa.array(blobs, pa.binary())], names=arrow_schema.names)

    return map_in_arrow(joined.select("image_name", "model", "grid", "mask", "height", "width", "pixels"), run, schema)


def network_outputs(images: DataFrame, network_path: str, keep=("path", "record_no"), batch_size: int = 64) -> DataFrame:
    """``keep``, ``logits``, ``embedding`` and ``mask`` for each byte image, from a network stored in a file.

    The network gives ``logits``, ``embedding`` and ``attention`` (layers,
    heads, tokens, tokens) for every image; ``mask`` is the attention of the
    class token rolled out over all layers.
    """
    keep = list(keep)
    numbers = T.ArrayType(T.DoubleType())
    schema = T.StructType(_fields(images, keep) + [T.StructField(c, numbers) for c in ("logits", "embedding", "mask")])
    network = images.sparkSession.sparkContext.broadcast(read_network(network_path))

    def run(batches):
        predict = load_network(*network.value)
        for batch in batches:
            for b in (batch.slice(at, batch_size) for at in range(0, batch.num_rows, batch_size)):
                h, w = (b.column(c).to_numpy(zero_copy_only=False) for c in ("height", "width"))
                found = predict(np.stack(_image_array(b.column("pixels"), h, w)).astype(np.float32) / np.float32(255))
                masks = [K.attention_rollout(a.ravel(), *a.shape[:3]) for a in found["attention"]]
                outputs = [[np.asarray(v, np.float64).ravel() for v in values] for values in (found["logits"], found["embedding"], masks)]
                yield pa.RecordBatch.from_arrays([*(b.column(c) for c in keep), *(pa.array(o, pa.list_(pa.float64())) for o in outputs)], schema.names)

    return map_in_arrow(images.select(*keep, "height", "width", "pixels"), run, schema)
