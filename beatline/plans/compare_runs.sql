-- Each run at its best epoch, ranked by macro recall within its dataset.
WITH history AS (
    SELECT run_id, key, step, value FROM run_metrics
    QUALIFY row_number() OVER (PARTITION BY run_id, key, step ORDER BY ts DESC, value DESC) = 1
), scores AS (
    SELECT run_id, key, step, CASE WHEN NOT isnan(value) THEN value END AS value FROM history
), epochs AS (
    SELECT run_id, step, value AS loss, row_number() OVER (PARTITION BY run_id ORDER BY value, step) AS nth,
           count(*) OVER (PARTITION BY run_id) AS epochs,
           first_value(value) OVER (PARTITION BY run_id ORDER BY step DESC) AS last_loss
    FROM scores WHERE key = 'Loss/test' AND value IS NOT NULL
), best AS (
    SELECT e.run_id, model, dataset, status, e.epochs, e.step AS best_epoch, loss, a.value AS accuracy, f.value AS f1_macro,
           r.value AS recall_macro, last_loss
    FROM epochs e
    LEFT JOIN runs USING (run_id)
    LEFT JOIN scores a ON a.run_id = e.run_id AND a.step = e.step AND a.key = 'metric/Accuracy'
    LEFT JOIN scores f ON f.run_id = e.run_id AND f.step = e.step AND f.key = 'metric/F1Score_macro'
    LEFT JOIN scores r ON r.run_id = e.run_id AND r.step = e.step AND r.key = 'metric/Recall_macro'
    WHERE nth = 1
)
SELECT *, row_number() OVER (PARTITION BY dataset ORDER BY recall_macro DESC NULLS LAST, run_id) AS rank FROM best
