-- Test rows whose beat the first run (by id) scored.
WITH ids AS (
    SELECT DISTINCT beat_id FROM scored_beats WHERE run_id = (SELECT min(run_id) FROM scored_beats)
), raw AS (SELECT beat_id, list_value(*COLUMNS('^s[0-9]{3}$')) AS signal, target FROM arrhythmia_test)
SELECT beat_id, signal, CAST(target AS BIGINT) AS target FROM raw WHERE beat_id IN (SELECT beat_id FROM ids)
