-- Valid distinct test beats in beat_id order cut into batches of 32.
WITH raw AS (SELECT beat_id, target, list_value(*COLUMNS('^s[0-9]{3}$')) AS x FROM arrhythmia_test),
keys AS (
    SELECT DISTINCT beat_id, CAST(target AS BIGINT) AS target FROM raw
    WHERE target IN (0, 1, 2, 3, 4) AND NOT list_bool_or(list_transform(x, lambda v: v IS NULL OR isnan(v)))
),
ranked AS (SELECT beat_id, row_number() OVER (ORDER BY beat_id) - 1 AS rk FROM keys)
SELECT beat_id, CAST(rk // 32 AS BIGINT) AS batch_id, CAST(rk % 32 AS INTEGER) AS pos FROM ranked
