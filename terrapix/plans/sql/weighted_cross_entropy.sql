-- Class-weighted and plain mean cross-entropy of every evaluation, weights 1 - n_k / n.
WITH d AS (SELECT DISTINCT * FROM val_logits WHERE logits IS NOT NULL),
l AS (SELECT run, epoch, step, label, ln(list_sum(list_transform(logits, lambda x: exp(x - list_max(logits))))) + list_max(logits) - logits[label + 1] AS loss FROM d),
pc AS (SELECT run, epoch, step, label, count(*) AS n_k, sum(loss) AS s_k FROM l GROUP BY 1, 2, 3, 4),
w AS (SELECT *, 1 - n_k / sum(n_k) OVER (PARTITION BY run, epoch, step) AS wt FROM pc)
SELECT run, epoch, step, sum(wt * s_k) / nullif(sum(wt * n_k), 0) AS loss, sum(s_k) / sum(n_k) AS unweighted_loss FROM w GROUP BY 1, 2, 3
