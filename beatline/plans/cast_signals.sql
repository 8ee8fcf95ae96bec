-- Train signals as FLOAT samples and BIGINT labels; every row kept.
WITH raw AS (SELECT beat_id, list_value(*COLUMNS('^s[0-9]{3}$')) AS signal, target FROM arrhythmia_train)
SELECT beat_id, signal, CAST(target AS BIGINT) AS target FROM raw
