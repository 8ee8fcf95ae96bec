-- Time and amplitude points of every distinct binary test beat.
WITH beats AS (SELECT DISTINCT beat_id, list_value(*COLUMNS('^s[0-9]{3}$')) AS signal, CAST(target AS BIGINT) AS target FROM ptb_test)
SELECT beat_id, CAST(unnest(range(187)) AS INTEGER) AS position, CAST(unnest(range(187)) * 8 AS INTEGER) AS time_ms,
       unnest(signal) AS amplitude, target
FROM beats
