"""NumPy kernels applied to Arrow batches inside Spark tasks.

Each kernel works on one batch of images at a time; Spark partitions the
images and runs the kernels in parallel through ``mapInArrow``.
"""

from __future__ import annotations

import hashlib
import io
import math

import numpy as np
import pyarrow as pa

# Per-channel statistics of the evaluation standardisation (R, G, B).
IMAGENET_MEAN = (0.485, 0.456, 0.406)
IMAGENET_STD = (0.229, 0.224, 0.225)


def list_values(arr: pa.Array, width: int) -> np.ndarray:
    """Values of a list column whose rows all hold ``width`` items, as an ``(n, width)`` array."""
    flat = arr.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(arr), width)


def binary_column(blobs: np.ndarray) -> pa.Array:
    """A binary column with one row per leading index of a C-contiguous uint8 array."""
    n = blobs.shape[0]
    size = int(np.prod(blobs.shape[1:])) if blobs.ndim > 1 else 0
    offsets = pa.py_buffer((np.arange(n + 1, dtype=np.int32) * size).tobytes())
    return pa.BinaryArray.from_buffers(pa.binary(), n, [None, offsets, pa.py_buffer(np.ascontiguousarray(blobs).tobytes())])


def float_list_column(values: np.ndarray) -> pa.Array:
    """A ``list<float>`` column with one row per leading index of ``values``."""
    n = values.shape[0]
    width = int(np.prod(values.shape[1:])) if values.ndim > 1 else 0
    offsets = pa.array(np.arange(n + 1, dtype=np.int32) * width, pa.int32())
    flat = pa.array(np.ascontiguousarray(values, dtype=np.float32).reshape(-1), pa.float32())
    return pa.ListArray.from_arrays(offsets, flat)


def compose_rgb(red: np.ndarray, green: np.ndarray, blue: np.ndarray, side: int):
    """Stack row-major bands into ``(n, side, side, 3)`` bytes scaled by one min and max per image.

    Each byte is ``floor(255 (x - m) / (M - m))`` in double precision; a
    constant image gives zeros. Returns ``(pixels, low, high)``.
    """
    stack = np.stack([red, green, blue], axis=-1).astype(np.float64).reshape(-1, side, side, 3)
    low = stack.min(axis=(1, 2, 3))
    high = stack.max(axis=(1, 2, 3))
    span = (high - low)[:, None, None, None]
    with np.errstate(divide="ignore", invalid="ignore"):
        scaled = np.floor(255.0 * (stack - low[:, None, None, None]) / span)
    scaled = np.where(span > 0, scaled, 0.0)
    return np.clip(scaled, 0, 255).astype(np.uint8), low, high


def bilinear_matrix(size_in: int, size_out: int) -> np.ndarray:
    """``(size_out, size_in)`` weights of bilinear resizing with pixel centres at half-integers.

    Source positions below 0 or above the last pixel repeat the edge; there is
    no antialiasing when shrinking.
    """
    scale = size_in / size_out
    src = (np.arange(size_out) + 0.5) * scale - 0.5
    src = np.clip(src, 0.0, size_in - 1)
    i0 = np.floor(src).astype(int)
    i1 = np.minimum(i0 + 1, size_in - 1)
    frac = src - i0
    w = np.zeros((size_out, size_in))
    w[np.arange(size_out), i0] += 1.0 - frac
    w[np.arange(size_out), i1] += frac
    return w


def resize(images: np.ndarray, height: int, width: int) -> np.ndarray:
    """Bilinear resize of ``(n, h, w, c)`` images to ``(n, height, width, c)`` in double precision."""
    wy = bilinear_matrix(images.shape[1], height)
    wx = bilinear_matrix(images.shape[2], width)
    return np.einsum("yh,nhwc,xw->nyxc", wy, images.astype(np.float64), wx, optimize=True)


def to_tensor(images: np.ndarray, mean, std) -> np.ndarray:
    """Divide by 255, standardise per channel and put channels first: ``(n, c, h, w)`` float32."""
    x = images / 255.0
    x = (x - np.asarray(mean)) / np.asarray(std)
    return np.ascontiguousarray(np.transpose(x, (0, 3, 1, 2))).astype(np.float32)


def eval_tensor(images: np.ndarray, size: int = 224) -> np.ndarray:
    """Resize the short side to ``size`` (keeping the aspect), centre-crop, standardise, channels first."""
    h, w = images.shape[1], images.shape[2]
    if h <= w:
        new_h, new_w = size, int(size * w / h)
    else:
        new_h, new_w = int(size * h / w), size
    resized = resize(images, new_h, new_w)
    top, left = (new_h - size) // 2, (new_w - size) // 2
    cropped = resized[:, top:top + size, left:left + size, :]
    return to_tensor(cropped, IMAGENET_MEAN, IMAGENET_STD)


def square_tensor(images: np.ndarray, size: int = 224) -> np.ndarray:
    """Resize to ``size`` x ``size`` and map 0..255 to -1..1, channels first."""
    return to_tensor(resize(images, size, size), (0.5, 0.5, 0.5), (0.5, 0.5, 0.5))


def seeded_rng(*parts) -> np.random.Generator:
    """A generator seeded from the text of ``parts``, the same on every machine and retry."""
    digest = hashlib.md5(":".join(str(p) for p in parts).encode()).digest()
    return np.random.default_rng(int.from_bytes(digest[:8], "little"))


def random_resized_crop(rng: np.random.Generator, h: int, w: int, scale=(0.08, 1.0), ratio=(3 / 4, 4 / 3)):
    """Top, left, height and width of a random crop covering a random area and aspect ratio.

    Ten tries, then a centre crop with the aspect clamped into ``ratio``.
    """
    area = h * w
    log_ratio = (math.log(ratio[0]), math.log(ratio[1]))
    for _ in range(10):
        target = area * rng.uniform(scale[0], scale[1])
        aspect = math.exp(rng.uniform(*log_ratio))
        cw = int(round(math.sqrt(target * aspect)))
        ch = int(round(math.sqrt(target / aspect)))
        if 0 < cw <= w and 0 < ch <= h:
            return int(rng.integers(0, h - ch + 1)), int(rng.integers(0, w - cw + 1)), ch, cw
    in_ratio = w / h
    if in_ratio < ratio[0]:
        cw, ch = w, int(round(w / ratio[0]))
    elif in_ratio > ratio[1]:
        ch, cw = h, int(round(h * ratio[1]))
    else:
        cw, ch = w, h
    return (h - ch) // 2, (w - cw) // 2, ch, cw


def augment_tensor(image: np.ndarray, rng: np.random.Generator, size: int = 224) -> np.ndarray:
    """Random resized crop, horizontal flip with probability 0.5, then the evaluation standardisation."""
    top, left, ch, cw = random_resized_crop(rng, image.shape[0], image.shape[1])
    crop = image[top:top + ch, left:left + cw, :][None]
    out = resize(crop, size, size)
    if rng.uniform() < 0.5:
        out = out[:, :, ::-1, :]
    return to_tensor(out, IMAGENET_MEAN, IMAGENET_STD)[0]


def attention_rollout(weights: np.ndarray, layers: int, heads: int, tokens: int) -> np.ndarray:
    """Class-token attention mask from per-layer attention (Abnar and Zuidema, 2020).

    Heads are averaged, the identity is added and rows are normalised; layers
    are multiplied with later layers on the left. Returns row 0 of the result
    without its first entry.
    """
    a = weights.astype(np.float64).reshape(layers, heads, tokens, tokens).mean(axis=1)
    joint = None
    eye = np.eye(tokens)
    for layer in range(layers):
        b = a[layer] + eye
        b = b / b.sum(axis=-1, keepdims=True)
        joint = b if joint is None else b @ joint
    return joint[0, 1:]


def npy_bytes(array: np.ndarray) -> bytes:
    """The ``.npy`` file content of an array."""
    buf = io.BytesIO()
    np.save(buf, array, allow_pickle=False)
    return buf.getvalue()


def load_npy(content: bytes) -> np.ndarray:
    """Parse ``.npy`` file content; pickled object arrays are refused."""
    return np.load(io.BytesIO(content), allow_pickle=False)
