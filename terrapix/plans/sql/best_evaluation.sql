-- Best evaluation of each run by balanced accuracy, earliest on ties.
WITH d AS (SELECT DISTINCT * FROM val_logits),
p AS (SELECT *, CAST(CASE WHEN logits IS NOT NULL THEN list_position(logits, list_max(logits)) - 1 END AS INTEGER) AS prediction FROM d),
pc AS (SELECT run, epoch, step, label, count(prediction) AS n_k, sum(CASE WHEN prediction = label THEN 1 ELSE 0 END) AS c_k,
       sum(CASE WHEN prediction IS NULL THEN 1 ELSE 0 END) AS u_k FROM p GROUP BY 1, 2, 3, 4),
ev AS (SELECT run, epoch, step, sum(n_k) AS n, sum(u_k) AS n_unscored, sum(c_k) / nullif(sum(n_k), 0) AS accuracy,
       avg(CASE WHEN n_k > 0 THEN c_k / n_k END) AS balanced_accuracy, CAST(count(CASE WHEN n_k > 0 THEN 1 END) AS INTEGER) AS n_classes_present
       FROM pc GROUP BY 1, 2, 3),
ix AS (SELECT *, CAST(row_number() OVER (PARTITION BY run ORDER BY epoch, step) - 1 AS INTEGER) AS eval_idx FROM ev),
r AS (SELECT *, CAST(count(*) OVER (PARTITION BY run) AS INTEGER) AS n_evaluations FROM ix)
SELECT run, eval_idx, epoch, step, balanced_accuracy, n_evaluations FROM (
  SELECT *, row_number() OVER (PARTITION BY run ORDER BY balanced_accuracy DESC, eval_idx) AS rn FROM r WHERE balanced_accuracy IS NOT NULL) WHERE rn = 1
