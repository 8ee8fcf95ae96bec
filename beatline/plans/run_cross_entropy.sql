-- Mean cross-entropy per run, stable for large scores; null when a row holds NaN.
WITH rows AS (
    SELECT run_id,
           list_max(logits) + ln(list_sum(list_transform(logits, lambda v: exp(v - list_max(logits))))) - logits[target + 1] AS loss,
           list_bool_or(list_transform(logits, lambda v: isnan(v))) AS has_nan
    FROM scored_beats WHERE target IS NOT NULL AND target >= 0 AND target < len(logits)
)
SELECT run_id, count(*) AS n,
       CASE WHEN sum(CASE WHEN has_nan THEN 1 ELSE 0 END) = 0 THEN avg(loss) END AS loss,
       CAST(sum(CASE WHEN has_nan THEN 1 ELSE 0 END) AS BIGINT) AS n_nan
FROM rows GROUP BY run_id
