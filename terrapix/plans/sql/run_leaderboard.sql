-- Runs ranked by best balanced accuracy among runs with the same class count.
WITH d AS (SELECT DISTINCT * FROM val_logits),
p AS (SELECT *, CAST(CASE WHEN logits IS NOT NULL THEN list_position(logits, list_max(logits)) - 1 END AS INTEGER) AS prediction FROM d),
pc AS (SELECT run, epoch, step, label, count(prediction) AS n_k, sum(CASE WHEN prediction = label THEN 1 ELSE 0 END) AS c_k,
       sum(CASE WHEN prediction IS NULL THEN 1 ELSE 0 END) AS u_k FROM p GROUP BY 1, 2, 3, 4),
ev AS (SELECT run, epoch, step, sum(n_k) AS n, sum(u_k) AS n_unscored, sum(c_k) / nullif(sum(n_k), 0) AS accuracy,
       avg(CASE WHEN n_k > 0 THEN c_k / n_k END) AS balanced_accuracy, CAST(count(CASE WHEN n_k > 0 THEN 1 END) AS INTEGER) AS n_classes_present
       FROM pc GROUP BY 1, 2, 3),
ix AS (SELECT *, CAST(row_number() OVER (PARTITION BY run ORDER BY epoch, step) - 1 AS INTEGER) AS eval_idx FROM ev),
w AS (SELECT run, CAST(max(len(logits)) AS INTEGER) AS n_classes FROM p WHERE logits IS NOT NULL GROUP BY 1),
b AS (SELECT run, balanced_accuracy AS best, eval_idx AS best_idx FROM (SELECT *, row_number() OVER (PARTITION BY run ORDER BY balanced_accuracy DESC, eval_idx) AS rn FROM ix WHERE balanced_accuracy IS NOT NULL) WHERE rn = 1),
f AS (SELECT run, accuracy AS final_accuracy FROM (SELECT *, row_number() OVER (PARTITION BY run ORDER BY eval_idx DESC) AS rn FROM ix) WHERE rn = 1)
SELECT b.run, w.n_classes, b.best, b.best_idx, f.final_accuracy, CAST(rank() OVER (PARTITION BY w.n_classes ORDER BY b.best DESC) AS INTEGER) AS place
FROM b JOIN f USING (run) LEFT JOIN w USING (run)
