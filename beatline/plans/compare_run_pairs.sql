-- Every two runs on the beats both scored, and the chance of so uneven a split between equal runs.
WITH beats AS (
    SELECT run_id, beat_id, bool_and(coalesce(list_position(logits, list_max(logits)) - 1 = target, false)) AS ok
    FROM scored_beats WHERE target IS NOT NULL GROUP BY run_id, beat_id
), pairs AS (
    SELECT a.run_id AS run_a, b.run_id AS run_b, count(*) AS n, count(*) FILTER (a.ok AND b.ok) AS both_right,
           count(*) FILTER (a.ok AND NOT b.ok) AS only_a, count(*) FILTER (b.ok AND NOT a.ok) AS only_b
    FROM beats a JOIN beats b ON a.beat_id = b.beat_id AND a.run_id < b.run_id GROUP BY a.run_id, b.run_id
)
SELECT *, least(1.0, 2 * list_sum([exp(lgamma(only_a + only_b + 1) - lgamma(i + 1) - lgamma(only_a + only_b - i + 1)
                                       - (only_a + only_b) * ln(2)) for i in range(0, least(only_a, only_b) + 1)])) AS p_value
FROM pairs
