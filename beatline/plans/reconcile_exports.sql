-- Each export row checked against the report lines with the same timestamp and pid.
WITH ex AS (
    SELECT export_file, experiment_tag, TRY_CAST(timestamp AS BIGINT) AS ts, TRY_CAST(pid AS INTEGER) AS p,
           TRY_CAST(loss AS DOUBLE) AS e_loss, TRY_CAST(recall AS DOUBLE) AS e_recall, TRY_CAST(accuracy AS DOUBLE) AS e_accuracy,
           TRY_CAST(config_hidden_size AS BIGINT) AS e_hidden, TRY_CAST(config_dropout AS DOUBLE) AS e_dropout,
           TRY_CAST(config_num_blocks AS BIGINT) AS e_blocks, TRY_CAST(config_num_heads AS BIGINT) AS e_heads,
           TRY_CAST(config_num_layers AS BIGINT) AS e_layers,
           row_number() OVER () AS row_key
    FROM trial_exports
), logs AS (
    SELECT DISTINCT timestamp, pid, experiment, trial_id, loss, recall, accuracy, config.hidden_size AS hidden_size,
           config.dropout AS dropout, config.num_blocks AS num_blocks, config.num_heads AS num_heads,
           config.num_layers AS num_layers
    FROM trial_reports
), cand AS (
    SELECT ex.*, l.experiment, l.trial_id,
           CASE
             WHEN l.timestamp IS NULL THEN 3
             WHEN NOT (
                 ((e_loss IS NULL OR isnan(e_loss)) AND (l.loss IS NULL OR isnan(l.loss))
                  OR (NOT (e_loss IS NULL OR isnan(e_loss)) AND NOT (l.loss IS NULL OR isnan(l.loss))
                      AND abs(e_loss - l.loss) <= 1e-9 * greatest(abs(e_loss), abs(l.loss))))
             AND ((e_recall IS NULL OR isnan(e_recall)) AND (l.recall IS NULL OR isnan(l.recall))
                  OR (NOT (e_recall IS NULL OR isnan(e_recall)) AND NOT (l.recall IS NULL OR isnan(l.recall))
                      AND abs(e_recall - l.recall) <= 1e-9 * greatest(abs(e_recall), abs(l.recall))))
             AND ((e_accuracy IS NULL OR isnan(e_accuracy)) AND (l.accuracy IS NULL OR isnan(l.accuracy))
                  OR (NOT (e_accuracy IS NULL OR isnan(e_accuracy)) AND NOT (l.accuracy IS NULL OR isnan(l.accuracy))
                      AND abs(e_accuracy - l.accuracy) <= 1e-9 * greatest(abs(e_accuracy), abs(l.accuracy))))) THEN 2
             WHEN coalesce(e_hidden <> l.hidden_size, false)
               OR coalesce(NOT (abs(e_dropout - l.dropout) <= 1e-9 * greatest(abs(e_dropout), abs(l.dropout))), false)
               OR coalesce(e_blocks <> l.num_blocks, false) OR coalesce(e_heads <> l.num_heads, false)
               OR coalesce(e_layers <> l.num_layers, false) THEN 1
             ELSE 0 END AS verdict
    FROM ex LEFT JOIN logs l ON l.timestamp = ex.ts AND l.pid = ex.p
), best AS (
    SELECT *, row_number() OVER (PARTITION BY row_key ORDER BY verdict, experiment, trial_id) AS rn FROM cand
)
SELECT export_file, experiment_tag, ts AS timestamp, p AS pid,
       experiment, trial_id,
       ['match', 'params_differ', 'metrics_differ', 'no_trial'][verdict + 1] AS status
FROM best WHERE rn = 1
