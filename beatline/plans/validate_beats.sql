-- Status of every train and test row: bad label, bad sample, repeat of an earlier copy, or ok.
WITH raw AS (
    SELECT beat_id, 'train' AS split, list_value(*COLUMNS('^s[0-9]{3}$')) AS x, target FROM arrhythmia_train
    UNION ALL
    SELECT beat_id, 'test' AS split, list_value(*COLUMNS('^s[0-9]{3}$')) AS x, target FROM arrhythmia_test
), staged AS (
    SELECT beat_id, split,
           CASE WHEN target IS NULL OR isnan(target) OR target NOT IN (0, 1, 2, 3, 4) THEN 'bad_label'
                WHEN list_bool_or(list_transform(x, lambda v: v IS NULL OR isnan(v))) THEN 'bad_sample'
                ELSE 'ok' END AS status0,
           CAST(list_position(list_transform(x, lambda v: v IS NULL OR isnan(v)), true) - 1 AS INTEGER) AS bad_position
    FROM raw
)
SELECT beat_id, split,
       CASE WHEN status0 = 'ok' AND row_number() OVER (PARTITION BY beat_id, split, status0) > 1 THEN 'repeat'
            ELSE status0 END AS status,
       bad_position
FROM staged
