-- Train and test files of the five-class dataset as one table with a split column.
WITH tr AS (SELECT beat_id, list_value(*COLUMNS('^s[0-9]{3}$')) AS signal, target FROM arrhythmia_train),
     te AS (SELECT beat_id, list_value(*COLUMNS('^s[0-9]{3}$')) AS signal, target FROM arrhythmia_test)
SELECT beat_id, 'train' AS split, signal, CAST(target AS BIGINT) AS target, 5 AS n_classes FROM tr
UNION ALL
SELECT beat_id, 'test' AS split, signal, CAST(target AS BIGINT) AS target, 5 AS n_classes FROM te
