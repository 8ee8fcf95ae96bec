-- One beat file as id, record, signal in column order and label as BIGINT; every row kept.
WITH raw AS (SELECT beat_id, record_id, list_value(*COLUMNS('^s[0-9]{3}$')) AS signal, target FROM arrhythmia_train)
SELECT beat_id, record_id, signal, CAST(target AS BIGINT) AS target FROM raw
