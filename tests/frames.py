"""Comparison of Spark results with reference rows, order-free and tolerant of float rounding."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = [
    "survey_clusters", "tile_records", "cluster_features", "image_embeddings", "val_logits",
    "val_regression", "step_metrics", "run_logs", "attention_maps", "id_lists",
]


def duck_rows(data_dir: str, sql: str, tables=TABLES) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "item"):
        return v.item()
    return v


def _key(row):
    out = []
    for v in row:
        if isinstance(v, float):
            out.append((1, round(v, 6)))
        elif v is None:
            out.append((0, 0))
        elif isinstance(v, tuple):
            out.append((2, tuple(round(x, 6) if isinstance(x, float) else (x if x is not None else -1e300) for x in v)))
        else:
            out.append((3, str(v)))
    return tuple(out)


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool) and not isinstance(b, bool):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def assert_same_rows(spark_df, ref_cols, ref_rows) -> None:
    """Spark rows equal the reference rows as multisets, columns matched by name."""
    got = [tuple(_norm(r[c]) for c in ref_cols) for r in spark_df.collect()]
    want = [tuple(_norm(v) for v in r) for r in ref_rows]
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    got.sort(key=_key)
    want.sort(key=_key)
    for g, w in zip(got, want):
        assert _close(g, w), f"row {g} != expected {w} (columns {ref_cols})"
