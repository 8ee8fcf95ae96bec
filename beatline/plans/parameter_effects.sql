-- Per sweep and parameter: range tried, winning value, and rank correlation of value and recall.
WITH lines AS (SELECT DISTINCT * FROM trial_reports),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY experiment, trial_id
                                 ORDER BY training_iteration DESC, timestamp DESC, time_total_s DESC) AS rn,
           count(*) OVER (PARTITION BY experiment, trial_id) AS reports
    FROM lines
), finals AS (SELECT * FROM ranked WHERE rn = 1),
trials AS (
    SELECT p.experiment, split_part(p.trial_dir, '_', 2) AS trial_id, p.trial_dir, p.dropout, p.hidden_size,
           p.num_blocks, p.num_heads, p.num_layers, p.output_size,
           CASE WHEN isnan(f.loss) THEN NULL ELSE f.loss END AS loss,
           CASE WHEN isnan(f.recall) THEN NULL ELSE f.recall END AS recall,
           CASE WHEN isnan(f.accuracy) THEN NULL ELSE f.accuracy END AS accuracy,
           f.training_iteration, f.time_total_s, to_timestamp(f.timestamp) AS reported_at,
           f.experiment IS NOT NULL AS reported
    FROM trial_params p LEFT JOIN finals f
      ON f.experiment = p.experiment AND f.trial_id = split_part(p.trial_dir, '_', 2)
),
settings AS (
    SELECT experiment, trial_id, recall, 'hidden_size' AS param, CAST(hidden_size AS DOUBLE) AS v FROM trials
    UNION ALL SELECT experiment, trial_id, recall, 'dropout' AS param, CAST(dropout AS DOUBLE) AS v FROM trials
    UNION ALL SELECT experiment, trial_id, recall, 'num_blocks' AS param, CAST(num_blocks AS DOUBLE) AS v FROM trials
    UNION ALL SELECT experiment, trial_id, recall, 'num_heads' AS param, CAST(num_heads AS DOUBLE) AS v FROM trials
    UNION ALL SELECT experiment, trial_id, recall, 'num_layers' AS param, CAST(num_layers AS DOUBLE) AS v FROM trials
), used AS (SELECT * FROM settings WHERE v IS NOT NULL AND NOT isnan(v)
), scored AS (
    SELECT *, rank() OVER (PARTITION BY experiment, param ORDER BY v) + (count(*) OVER (PARTITION BY experiment, param, v) - 1) / 2 AS x,
           rank() OVER (PARTITION BY experiment, param ORDER BY recall) + (count(*) OVER (PARTITION BY experiment, param, recall) - 1) / 2 AS y
    FROM used WHERE recall IS NOT NULL
), effects AS (
    SELECT experiment, param, CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation,
           first(v ORDER BY recall DESC, trial_id) AS best_value
    FROM scored GROUP BY experiment, param
), ranges AS (
    SELECT experiment, param, count(*) AS trials, count(recall) AS scored, min(v) AS low, max(v) AS high
    FROM used GROUP BY experiment, param
)
SELECT experiment, param, trials, scored, low, high, best_value, correlation
FROM ranges LEFT JOIN effects USING (experiment, param)
