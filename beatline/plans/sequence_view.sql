-- Every test signal padded to 192 as a list of one-element lists.
WITH raw AS (SELECT beat_id, list_concat(list_value(*COLUMNS('^s[0-9]{3}$')), [0, 0, 0, 0, 0]::FLOAT[]) AS p FROM arrhythmia_test)
SELECT beat_id, list_transform(p, lambda v: [v]) AS x FROM raw
