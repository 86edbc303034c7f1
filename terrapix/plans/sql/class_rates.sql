-- Per-class true-positive, false-positive and true-negative rates of every evaluation.
WITH d AS (SELECT DISTINCT * FROM val_logits),
p AS (SELECT *, CAST(CASE WHEN logits IS NOT NULL THEN list_position(logits, list_max(logits)) - 1 END AS INTEGER) AS prediction FROM d),
k AS (SELECT run, max(len(logits)) AS kk FROM p WHERE logits IS NOT NULL GROUP BY 1),
ev AS (SELECT DISTINCT run, epoch, step FROM p),
g AS (SELECT ev.run, ev.epoch, ev.step, CAST(a.l AS INTEGER) AS label, CAST(b.q AS INTEGER) AS prediction FROM ev JOIN k USING (run),
      LATERAL (SELECT range AS l FROM range(k.kk)) a, LATERAL (SELECT range AS q FROM range(k.kk)) b),
cn AS (SELECT run, epoch, step, CAST(label AS INTEGER) AS label, prediction, count(*) AS n FROM p WHERE prediction IS NOT NULL GROUP BY 1, 2, 3, 4, 5),
cells AS (SELECT g.run, g.epoch, g.step, g.label, g.prediction, coalesce(cn.n, 0) AS n FROM g LEFT JOIN cn USING (run, epoch, step, label, prediction)),
rw AS (SELECT run, epoch, step, label AS class_id, sum(n) AS row_k, sum(CASE WHEN label = prediction THEN n ELSE 0 END) AS diag_k FROM cells GROUP BY 1, 2, 3, 4),
cl AS (SELECT run, epoch, step, prediction AS class_id, sum(n) AS col_k FROM cells GROUP BY 1, 2, 3, 4),
tt AS (SELECT run, epoch, step, sum(n) AS total FROM cells GROUP BY 1, 2, 3),
j AS (SELECT * FROM rw JOIN cl USING (run, epoch, step, class_id) JOIN tt USING (run, epoch, step))
SELECT run, epoch, step, class_id, CASE WHEN row_k <> 0 THEN diag_k / row_k END AS tpr,
  CASE WHEN total - row_k <> 0 THEN (col_k - diag_k) / (total - row_k) END AS fpr,
  1 - CASE WHEN total - row_k <> 0 THEN (col_k - diag_k) / (total - row_k) END AS tnr FROM j
