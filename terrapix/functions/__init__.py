"""Column functions: cluster ids, tile names, rounding, classes and score arrays."""

from terrapix.functions.arrays import concat_features, cross_entropy_at, log_sum_exp, predict_class
from terrapix.functions.ids import (
    clean_id,
    country_code,
    country_of,
    file_name_of,
    file_stem,
    id_from_tile_name,
    is_cluster_id,
    survey_folder,
    year_of,
)
from terrapix.functions.numeric import (
    clip_upper,
    count_edges_below,
    is_missing,
    nan_to_null,
    round_even,
    threshold_class,
)

__all__ = [
    "clean_id", "clip_upper", "concat_features", "count_edges_below", "country_code", "country_of",
    "cross_entropy_at", "file_name_of", "file_stem", "id_from_tile_name", "is_cluster_id",
    "is_missing", "log_sum_exp", "nan_to_null", "predict_class", "round_even", "survey_folder",
    "threshold_class", "year_of",
]
