"""terrapix: survey-outcome analytics over satellite imagery, as Spark jobs.

The package curates geolocated survey clusters and bins their outcomes into
classes, turns raw tile bands into RGB images and model tensors, joins images,
labels and precomputed features, makes reproducible splits, fits and applies
models with MLlib, and evaluates, compares and explains the results.

Every public function takes and returns Spark DataFrames (or Columns) so that
steps chain with ``DataFrame.transform`` and run on a cluster.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming", "session"]
