-- Class-weighted mean cross-entropy per run; weights are inverse class frequencies of each dataset's valid distinct train beats.
WITH a AS (SELECT beat_id, target, list_value(*COLUMNS('^s[0-9]{3}$')) AS x FROM arrhythmia_train),
p AS (SELECT beat_id, target, list_value(*COLUMNS('^s[0-9]{3}$')) AS x FROM ptb_train),
ka AS (SELECT DISTINCT beat_id, CAST(target AS BIGINT) AS target FROM a
       WHERE target IN (0, 1, 2, 3, 4) AND NOT list_bool_or(list_transform(x, lambda v: v IS NULL OR isnan(v)))),
kp AS (SELECT DISTINCT beat_id, CAST(target AS BIGINT) AS target FROM p
       WHERE target IN (0, 1) AND NOT list_bool_or(list_transform(x, lambda v: v IS NULL OR isnan(v)))),
ca AS (SELECT target, count(*) AS n FROM ka GROUP BY target),
cp AS (SELECT target, count(*) AS n FROM kp GROUP BY target),
w AS (
    SELECT 5 AS k, target, (1.0 / n) / sum(1.0 / n) OVER () AS weight FROM ca
    UNION ALL
    SELECT 2 AS k, target, (1.0 / n) / sum(1.0 / n) OVER () AS weight FROM cp
), r AS (
    SELECT run_id, target, len(logits) AS k,
           list_max(logits) + ln(list_sum(list_transform(logits, lambda v: exp(v - list_max(logits))))) - logits[target + 1] AS loss,
           list_bool_or(list_transform(logits, lambda v: isnan(v))) AS has_nan
    FROM scored_beats WHERE target IS NOT NULL AND target >= 0 AND target < len(logits)
)
SELECT r.run_id,
       CASE WHEN sum(CASE WHEN r.has_nan THEN 1 ELSE 0 END) = 0 AND sum(coalesce(w.weight, 0)) <> 0
            THEN sum(coalesce(w.weight, 0) * r.loss) / sum(coalesce(w.weight, 0)) END AS loss
FROM r LEFT JOIN w ON w.k = r.k AND w.target = r.target
GROUP BY r.run_id
