-- Headline metrics per run over the stored scores (see scored_class_stats.sql for the class table).
WITH class_stats AS (
WITH scored AS (
    SELECT run_id, target, CAST(list_position(logits, list_max(logits)) - 1 AS BIGINT) AS prediction
    FROM scored_beats WHERE target IS NOT NULL
), cells AS (
    SELECT run_id, target, prediction, count(*) AS n FROM scored GROUP BY run_id, target, prediction
), classes AS (
    SELECT run_id, target AS cls FROM cells UNION SELECT run_id, prediction AS cls FROM cells
)
SELECT c.run_id, c.cls,
       CAST(sum(CASE WHEN x.target = c.cls AND x.prediction = c.cls THEN x.n ELSE 0 END) AS DOUBLE) AS tp,
       CAST(sum(CASE WHEN x.target = c.cls THEN x.n ELSE 0 END) AS DOUBLE) AS support,
       CAST(sum(CASE WHEN x.prediction = c.cls THEN x.n ELSE 0 END) AS DOUBLE) AS predicted
FROM classes c JOIN cells x ON x.run_id = c.run_id
GROUP BY c.run_id, c.cls
)
SELECT run_id,
       CAST(sum(support) AS BIGINT) AS n,
       sum(tp) / sum(support) AS accuracy,
       sum(tp) / sum(support) AS f1_micro,
       avg(2 * tp / (support + predicted)) AS f1_macro,
       sum(tp) / sum(support) AS precision_micro,
       avg(CASE WHEN predicted > 0 THEN tp / predicted END) AS precision_macro,
       avg(CASE WHEN support > 0 THEN tp / support END) AS recall_macro
FROM class_stats GROUP BY run_id
