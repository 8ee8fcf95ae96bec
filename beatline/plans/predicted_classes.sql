-- Predicted class of every stored score row: first position of the largest score.
SELECT run_id, beat_id, CAST(list_position(logits, list_max(logits)) - 1 AS BIGINT) AS prediction FROM scored_beats
