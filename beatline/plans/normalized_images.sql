-- The 1 x 16 x 12 test images standardised with mean 0.5 and std 0.5.
WITH raw AS (SELECT beat_id, list_concat(list_value(*COLUMNS('^s[0-9]{3}$')), [0, 0, 0, 0, 0]::FLOAT[]) AS p FROM arrhythmia_test)
SELECT beat_id,
       [list_transform(range(16), lambda r: list_transform(p[r * 12 + 1 : r * 12 + 12],
                                                           lambda v: CAST((CAST(v AS DOUBLE) - 0.5) / 0.5 AS FLOAT)))] AS x
FROM raw
