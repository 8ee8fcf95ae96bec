-- Per run: the highest threshold that flags 95 % of abnormal rows, its false alarms, and the area under the curve.
WITH usable AS (
    SELECT run_id, target <> 0 AS abnormal, CAST(logits AS DOUBLE[]) AS z FROM scored_beats
    WHERE target IS NOT NULL AND len(logits) >= 2 AND len([v for v in logits if v IS NOT NULL AND isfinite(v)]) = len(logits)
), scored AS (
    SELECT run_id, abnormal, list_max(z[2:]) + ln(list_sum([exp(v - list_max(z[2:])) for v in z[2:]])) - z[1] AS score FROM usable
), points AS (
    SELECT run_id, score, count(*) FILTER (abnormal) AS a, count(*) FILTER (NOT abnormal) AS b FROM scored GROUP BY run_id, score
), ranked AS (
    SELECT *, sum(a) OVER above AS caught, sum(b) OVER above AS alarms, sum(a) OVER (PARTITION BY run_id) AS all_a,
           sum(b) OVER (PARTITION BY run_id) AS all_b
    FROM points WINDOW above AS (PARTITION BY run_id ORDER BY score DESC)
), best AS (
    SELECT run_id, max(score) AS threshold FROM ranked WHERE caught * 20 >= all_a * 19 AND all_a > 0 GROUP BY run_id
), areas AS (
    SELECT run_id, CASE WHEN max(all_b) > 0 THEN sum(a * (all_b - alarms + b / 2)) / (max(all_a) * max(all_b)) END AS auc
    FROM ranked WHERE all_a > 0 GROUP BY run_id
)
SELECT run_id, CAST(all_a + all_b AS BIGINT) AS n, CAST(all_a AS BIGINT) AS n_abnormal, threshold,
       CAST(caught + alarms AS BIGINT) AS n_flagged, caught / all_a AS recall, caught / (caught + alarms) AS precision, auc
FROM best JOIN ranked USING (run_id) JOIN areas USING (run_id) WHERE score = threshold
