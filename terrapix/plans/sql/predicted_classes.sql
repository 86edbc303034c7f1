-- Predicted class (first largest logit) of each distinct score row.
WITH d AS (SELECT DISTINCT * FROM val_logits),
p AS (SELECT *, CAST(CASE WHEN logits IS NOT NULL THEN list_position(logits, list_max(logits)) - 1 END AS INTEGER) AS prediction FROM d)
SELECT run, epoch, step, dhsid, label, prediction, CASE WHEN prediction IS NOT NULL THEN prediction = label END AS correct FROM p
