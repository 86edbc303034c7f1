-- Current embedding per image and model: the latest scoring; ties at the latest time left out.
WITH d AS (SELECT DISTINCT * FROM image_embeddings),
m AS (SELECT *, max(scored_at) OVER (PARTITION BY image_name, model) AS latest FROM d),
l AS (SELECT * FROM m WHERE scored_at = latest),
ok AS (SELECT image_name, model FROM l GROUP BY 1, 2 HAVING count(*) = 1)
SELECT l.image_name, l.model, embedding, scored_at, CAST(len(embedding) AS INTEGER) AS dims FROM l JOIN ok USING (image_name, model)
