"""Declared schemas of the delivered tables, so scans never infer types."""

from __future__ import annotations

from pyspark.sql import types as T

SURVEY_CLUSTERS = T.StructType([
    T.StructField("dhsid", T.StringType()),
    T.StructField("dhsyear", T.IntegerType()),
    T.StructField("latnum", T.DoubleType()),
    T.StructField("longnum", T.DoubleType()),
    T.StructField("urban_rura", T.StringType()),
    T.StructField("mean_bmi", T.DoubleType()),
    T.StructField("median_bmi", T.DoubleType()),
    T.StructField("under5_mortality_rate", T.DoubleType()),
    T.StructField("fully_vaccinated_children_rate", T.DoubleType()),
    T.StructField("unnamed_0", T.LongType()),
])

_FLOATS = T.ArrayType(T.FloatType())

TILE_RECORDS = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("record_no", T.IntegerType()),
    T.StructField("dhsid", T.StringType()),
    T.StructField("mean_bmi", T.FloatType()),
    T.StructField("median_bmi", T.FloatType()),
    T.StructField("under5_mortality_rate", T.FloatType()),
    T.StructField("red", _FLOATS),
    T.StructField("green", _FLOATS),
    T.StructField("blue", _FLOATS),
    T.StructField("file_bytes", T.LongType()),
    T.StructField("modified_at", T.TimestampType()),
    T.StructField("ingested_at", T.TimestampType()),
])

IMAGE_EMBEDDINGS = T.StructType([
    T.StructField("image_name", T.StringType()),
    T.StructField("model", T.StringType()),
    T.StructField("embedding", _FLOATS),
    T.StructField("scored_at", T.TimestampType()),
])

VAL_LOGITS = T.StructType([
    T.StructField("run", T.StringType()),
    T.StructField("epoch", T.IntegerType()),
    T.StructField("step", T.IntegerType()),
    T.StructField("dhsid", T.StringType()),
    T.StructField("label", T.LongType()),
    T.StructField("logits", T.ArrayType(T.DoubleType())),
])

VAL_REGRESSION = T.StructType([
    T.StructField("run", T.StringType()),
    T.StructField("epoch", T.IntegerType()),
    T.StructField("step", T.IntegerType()),
    T.StructField("dhsid", T.StringType()),
    T.StructField("target", T.DoubleType()),
    T.StructField("output", T.DoubleType()),
])

STEP_METRICS = T.StructType([
    T.StructField("run", T.StringType()),
    T.StructField("epoch", T.IntegerType()),
    T.StructField("step", T.IntegerType()),
    T.StructField("n_rows", T.IntegerType()),
    T.StructField("loss", T.DoubleType()),
    T.StructField("n_correct", T.IntegerType()),
    T.StructField("logged_at", T.TimestampType()),
])

RUN_LOGS = T.StructType([
    T.StructField("run", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("written_at", T.TimestampType()),
    T.StructField("text", T.StringType()),
])

ATTENTION_MAPS = T.StructType([
    T.StructField("image_name", T.StringType()),
    T.StructField("model", T.StringType()),
    T.StructField("layers", T.IntegerType()),
    T.StructField("heads", T.IntegerType()),
    T.StructField("tokens", T.IntegerType()),
    T.StructField("weights", _FLOATS),
])

ID_LISTS = T.StructType([
    T.StructField("list_name", T.StringType()),
    T.StructField("dhsid", T.StringType()),
    T.StructField("added_at", T.TimestampType()),
])

N_FEATURES = 3999
FEATURE_COLUMNS = [f"feat_{i}" for i in range(1, N_FEATURES + 1)]

CLUSTER_FEATURES = T.StructType(
    [
        T.StructField("dhsid", T.StringType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
    ]
    + [T.StructField(c, T.DoubleType()) for c in FEATURE_COLUMNS]
)

TILE_FILES = T.StructType([T.StructField("path", T.StringType()), T.StructField("content", T.BinaryType())])
SURVEY_FILES = T.StructType([T.StructField("file_name", T.StringType()), T.StructField("content", T.StringType())])

TABLES = {
    "survey_clusters": SURVEY_CLUSTERS,
    "tile_records": TILE_RECORDS,
    "image_embeddings": IMAGE_EMBEDDINGS,
    "val_logits": VAL_LOGITS,
    "val_regression": VAL_REGRESSION,
    "step_metrics": STEP_METRICS,
    "run_logs": RUN_LOGS,
    "attention_maps": ATTENTION_MAPS,
    "id_lists": ID_LISTS,
    "cluster_features": CLUSTER_FEATURES,
    "tile_files": TILE_FILES,
    "survey_files": SURVEY_FILES,
}
