-- Whole-test-set macro recall beside the mean of per-batch macro recalls, and their difference.
WITH s AS (
    SELECT run_id, beat_id, target, logits, CAST(list_position(logits, list_max(logits)) - 1 AS BIGINT) AS prediction FROM scored_beats WHERE target IS NOT NULL
), b AS (
    SELECT *, (row_number() OVER (PARTITION BY run_id ORDER BY beat_id, logits) - 1) // 32 AS batch_id FROM s
), cells AS (
    SELECT run_id, batch_id, target, prediction, count(*) AS n FROM b GROUP BY ALL
), classes AS (
    SELECT run_id, batch_id, target AS cls FROM cells UNION SELECT run_id, batch_id, prediction FROM cells
), stats AS (
    SELECT c.run_id, c.batch_id, c.cls,
           CAST(sum(CASE WHEN x.target = c.cls AND x.prediction = c.cls THEN x.n ELSE 0 END) AS DOUBLE) AS tp,
           CAST(sum(CASE WHEN x.target = c.cls THEN x.n ELSE 0 END) AS DOUBLE) AS support
    FROM classes c JOIN cells x ON x.run_id = c.run_id AND x.batch_id = c.batch_id
    GROUP BY c.run_id, c.batch_id, c.cls
), quality AS (
    SELECT run_id, batch_id, avg(CASE WHEN support > 0 THEN tp / support END) AS recall_macro,
           sum(tp) / sum(support) AS accuracy
    FROM stats GROUP BY run_id, batch_id
), losses AS (
    SELECT run_id, batch_id,
           CASE WHEN sum(CASE WHEN list_bool_or(list_transform(logits, lambda v: isnan(v))) THEN 1 ELSE 0 END) = 0
                THEN avg(list_max(logits) + ln(list_sum(list_transform(logits, lambda v: exp(v - list_max(logits))))) - logits[target + 1]) END AS loss
    FROM b WHERE target >= 0 AND target < len(logits) GROUP BY run_id, batch_id
), per_batch AS (
    SELECT q.run_id, q.batch_id, q.recall_macro, q.accuracy, l.loss
    FROM quality q LEFT JOIN losses l ON l.run_id = q.run_id AND l.batch_id = q.batch_id
),
bm AS (SELECT run_id, avg(recall_macro) AS batch_mean_recall FROM per_batch GROUP BY run_id),
whole AS (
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
SELECT run_id, sum(tp) / sum(support) AS recall_micro,
       avg(CASE WHEN support > 0 THEN tp / support END) AS recall_macro,
       avg(CASE WHEN support > 0 THEN tp / support ELSE 0 END) AS recall_macro_zero
FROM class_stats GROUP BY run_id
)
SELECT coalesce(w.run_id, bm.run_id) AS run_id, w.recall_macro, bm.batch_mean_recall,
       bm.batch_mean_recall - w.recall_macro AS gap
FROM whole w FULL JOIN bm ON bm.run_id = w.run_id
