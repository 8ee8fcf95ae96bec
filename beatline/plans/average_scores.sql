-- Precision, recall and F1 per run weighted by class size, and those of class 1 in two-class runs.
WITH scored AS (
    SELECT run_id, target, list_position(logits, list_max(logits)) - 1 AS prediction, len(logits) = 2 AS two
    FROM scored_beats WHERE target IS NOT NULL
), classes AS (
    SELECT run_id, target AS cls FROM scored UNION SELECT run_id, prediction FROM scored
), stats AS (
    SELECT c.run_id, cls, bool_and(two) AS two, count(*) FILTER (target = cls AND prediction = cls) AS tp,
           count(*) FILTER (target = cls) AS support, count(*) FILTER (prediction = cls) AS predicted
    FROM classes c JOIN scored s ON s.run_id = c.run_id GROUP BY c.run_id, cls
)
SELECT run_id, sum(tp / nullif(predicted, 0) * support) / nullif(sum(support) FILTER (predicted > 0), 0) AS precision_weighted,
       sum(tp) / sum(support) AS recall_weighted, sum(2 * tp / (support + predicted) * support) / sum(support) AS f1_weighted,
       max(tp / nullif(predicted, 0)) FILTER (two AND cls = 1) AS precision_binary,
       max(tp / nullif(support, 0)) FILTER (two AND cls = 1) AS recall_binary,
       max(2 * tp / (support + predicted)) FILTER (two AND cls = 1) AS f1_binary
FROM stats GROUP BY run_id
