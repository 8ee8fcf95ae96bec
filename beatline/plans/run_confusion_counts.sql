-- Dense confusion matrix per run over the run's own class set.
WITH scored AS (
    SELECT run_id, target, CAST(list_position(logits, list_max(logits)) - 1 AS BIGINT) AS prediction FROM scored_beats WHERE target IS NOT NULL
), cells AS (
    SELECT run_id, target, prediction, count(*) AS n FROM scored GROUP BY run_id, target, prediction
), classes AS (
    SELECT run_id, target AS cls FROM cells UNION SELECT run_id, prediction AS cls FROM cells
)
SELECT t.run_id, t.cls AS target, p.cls AS prediction, CAST(coalesce(c.n, 0) AS BIGINT) AS n
FROM classes t JOIN classes p ON t.run_id = p.run_id
LEFT JOIN cells c ON c.run_id = t.run_id AND c.target = t.cls AND c.prediction = p.cls
