"""Properties on generated rows: confusion cells add up, metrics agree with a direct count."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from terrapix.operators import metrics as M

logits = st.lists(st.floats(-5, 5, allow_nan=False, width=32), min_size=3, max_size=3)
rows = st.lists(st.tuples(st.integers(0, 1), st.integers(0, 2), st.one_of(st.none(), logits)), min_size=1, max_size=40)


@settings(max_examples=15, deadline=None)
@given(rows)
def test_cells_sum_to_scored_rows_and_metrics_agree(spark, data):
    df = spark.createDataFrame(
        [("run_a", 0, step, f"KQ2004{i:08d}", label, lg) for i, (step, label, lg) in enumerate(data)],
        "run string, epoch int, step int, dhsid string, label bigint, logits array<double>",
    )
    scored = M.with_predictions(df)
    cells = M.confusion_cells(scored).collect()
    metrics = {r["step"]: r for r in M.accuracy_metrics(scored).collect()}
    for step in {s for s, _, _ in data}:
        mine = [(label, lg) for s, label, lg in data if s == step]
        with_scores = [(label, max(range(3), key=lambda k: (lg[k], -k))) for label, lg in mine if lg is not None]
        step_cells = [c for c in cells if c["step"] == step]
        if with_scores:
            assert len(step_cells) == 9
        assert sum(c["n"] for c in step_cells) == len(with_scores)
        m = metrics[step]
        assert m["n"] == len(with_scores) and m["n_unscored"] == len(mine) - len(with_scores)
        if with_scores:
            assert abs(m["accuracy"] - sum(a == b for a, b in with_scores) / len(with_scores)) < 1e-12
            present = sorted({a for a, _ in with_scores})
            recall = [sum(1 for a, b in with_scores if a == k and b == k) / sum(1 for a, _ in with_scores if a == k) for k in present]
            assert abs(m["balanced_accuracy"] - sum(recall) / len(recall)) < 1e-12
            assert m["n_classes_present"] == len(present)
        else:
            assert m["accuracy"] is None and m["balanced_accuracy"] is None
