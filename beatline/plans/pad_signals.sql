-- Every test row's signal padded with zeros to 192 samples.
WITH raw AS (SELECT beat_id, list_value(*COLUMNS('^s[0-9]{3}$')) AS signal FROM arrhythmia_test)
SELECT beat_id, list_concat(signal, [0, 0, 0, 0, 0]::FLOAT[]) AS padded FROM raw
