-- Typed export rows stacked by name; rows equal apart from their file become one row with a file count.
WITH typed AS (
    SELECT export_file, experiment_tag,
           TRY_CAST(split_part(experiment_tag, '_', 1) AS INTEGER) AS trial_n,
           CASE WHEN isnan(TRY_CAST(loss AS DOUBLE)) THEN NULL ELSE TRY_CAST(loss AS DOUBLE) END AS loss,
           CASE WHEN isnan(TRY_CAST(recall AS DOUBLE)) THEN NULL ELSE TRY_CAST(recall AS DOUBLE) END AS recall,
           CASE WHEN isnan(TRY_CAST(accuracy AS DOUBLE)) THEN NULL ELSE TRY_CAST(accuracy AS DOUBLE) END AS accuracy,
           CASE WHEN isnan(TRY_CAST(time_total_s AS DOUBLE)) THEN NULL ELSE TRY_CAST(time_total_s AS DOUBLE) END AS time_total_s,
           to_timestamp(TRY_CAST(timestamp AS BIGINT)) AS reported_at,
           CASE done WHEN 'True' THEN true WHEN 'False' THEN false END AS done,
           TRY_CAST(training_iteration AS INTEGER) AS training_iteration,
           TRY_CAST(pid AS INTEGER) AS pid,
           try_strptime(date, '%Y-%m-%d_%H-%M-%S') AS started,
           TRY_CAST(config_hidden_size AS BIGINT) AS hidden_size,
           CASE WHEN isnan(TRY_CAST(config_dropout AS DOUBLE)) THEN NULL ELSE TRY_CAST(config_dropout AS DOUBLE) END AS dropout,
           TRY_CAST(config_output_size AS BIGINT) AS output_size,
           TRY_CAST(config_num_blocks AS BIGINT) AS num_blocks,
           TRY_CAST(config_num_heads AS BIGINT) AS num_heads,
           TRY_CAST(config_num_layers AS BIGINT) AS num_layers
    FROM trial_exports
)
SELECT experiment_tag, loss, recall, accuracy, reported_at, pid, hidden_size, dropout, num_blocks, num_heads, num_layers,
       CAST(count(DISTINCT export_file) AS INTEGER) AS files
FROM typed
GROUP BY experiment_tag, trial_n, loss, recall, accuracy, time_total_s, reported_at, done, training_iteration, pid,
         started, hidden_size, dropout, output_size, num_blocks, num_heads, num_layers
