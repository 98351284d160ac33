"""Reference SQL for the evaluation reports, used as an independent check in tests.

Each constant is a complete DuckDB query over the tables registered as views
under their own names (``employee_snapshots``, ``prediction_log``,
``scoring_runs``).  They restate each report's definition row by row with plain
window functions, so they are only meant for small test tables.
"""

# Shared prefix: the current snapshot table and the scored rows of every run.
SCORED_ROWS_CTE = """
WITH clean AS (
    SELECT * REPLACE (CAST(try_strptime(snapshot_date, '%Y-%m-%d') AS DATE) AS snapshot_date)
    FROM employee_snapshots
    WHERE regexp_full_match(coalesce(snapshot_date, ''), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
      AND try_strptime(snapshot_date, '%Y-%m-%d') IS NOT NULL
      AND (attrition_within_90_days IS NULL OR attrition_within_90_days IN (0, 1))
      AND engagement_score IS NOT NULL AND NOT isnan(engagement_score)
      AND engagement_score >= 0 AND engagement_score <= 100
),
current_snapshots AS (
    SELECT * FROM clean
    QUALIFY row_number() OVER (PARTITION BY employee_id ORDER BY loaded_at DESC) = 1
),
latest AS (
    SELECT * FROM prediction_log
    QUALIFY row_number() OVER (
        PARTITION BY run_id, employee_id ORDER BY scored_at DESC, prediction_id DESC) = 1
),
scored AS (
    SELECT l.run_id, l.employee_id, c.snapshot_date, c.attrition_within_90_days AS label, l.score,
           c.department, c.job_family, c.job_level, c.location, c.employment_type
    FROM latest l JOIN current_snapshots c ON l.employee_id = c.employee_id
    WHERE c.attrition_within_90_days IN (0, 1)
      AND l.score IS NOT NULL AND NOT isnan(l.score) AND l.score >= 0 AND l.score <= 1
),
with_threshold AS (
    SELECT s.*, r.operating_threshold FROM scored s JOIN scoring_runs r USING (run_id)
)
"""

RANKED_CTE = """,
per_score AS (
    SELECT run_id, score, sum(label)::DOUBLE AS pos, sum(1 - label)::DOUBLE AS neg
    FROM scored GROUP BY run_id, score
),
cum AS (
    SELECT *, sum(pos) OVER w AS tp, sum(neg) OVER w AS fp,
           sum(pos) OVER (PARTITION BY run_id) AS p_all, sum(neg) OVER (PARTITION BY run_id) AS q_all
    FROM per_score
    WINDOW w AS (PARTITION BY run_id ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
ranking AS (
    SELECT run_id, max(p_all)::BIGINT AS positive_count, max(q_all)::BIGINT AS negative_count,
           CASE WHEN max(p_all) > 0 AND max(q_all) > 0
                THEN sum(neg * (2 * tp - pos)) / (2 * max(p_all) * max(q_all)) END AS roc_auc,
           CASE WHEN max(p_all) > 0 THEN sum(pos * tp / (tp + fp)) / max(p_all) END AS pr_auc
    FROM cum GROUP BY run_id
)
"""

PREDICTIONS = SCORED_ROWS_CTE + """
SELECT run_id, employee_id, snapshot_date, label AS actual_target, score AS predicted_probability,
       operating_threshold, CAST(score >= operating_threshold AS BIGINT) AS predicted_class
FROM with_threshold
"""

CONFUSION_MATRIX = SCORED_ROWS_CTE + """,
cells AS (SELECT * FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) t(actual, predicted))
SELECT r.run_id, CAST(c.actual AS BIGINT) AS actual, CAST(c.predicted AS BIGINT) AS predicted,
       CAST(count(w.run_id) AS BIGINT) AS count
FROM (SELECT DISTINCT run_id FROM with_threshold) r CROSS JOIN cells c
LEFT JOIN with_threshold w
  ON w.run_id = r.run_id AND w.label = c.actual
 AND CAST(w.score >= w.operating_threshold AS INTEGER) = c.predicted
GROUP BY r.run_id, c.actual, c.predicted
"""

THRESHOLD_METRICS = SCORED_ROWS_CTE + """,
c AS (
    SELECT run_id, max(operating_threshold) AS threshold, count(*) AS n,
           count_if(score >= operating_threshold AND label = 1) AS tp,
           count_if(score >= operating_threshold AND label = 0) AS fp,
           count_if(score < operating_threshold AND label = 1) AS fn
    FROM with_threshold GROUP BY run_id
)
SELECT run_id, threshold, CAST(tp + fp AS BIGINT) AS predicted_positive_count,
       (tp + fp) / n::DOUBLE AS predicted_positive_rate,
       CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp)::DOUBLE END AS precision,
       CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn)::DOUBLE END AS recall,
       CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE 2 * tp / (2 * tp + fp + fn)::DOUBLE END AS f1
FROM c
"""

ROC_AUC = SCORED_ROWS_CTE + RANKED_CTE + """
SELECT run_id, positive_count, negative_count, roc_auc FROM ranking
"""

AVERAGE_PRECISION = SCORED_ROWS_CTE + RANKED_CTE + """
SELECT run_id, pr_auc FROM ranking
"""

BRIER_SCORE = SCORED_ROWS_CTE + """
SELECT run_id, count(*) AS record_count, avg((score - label) * (score - label)) AS brier_score
FROM scored GROUP BY run_id
"""

EVALUATE = SCORED_ROWS_CTE + RANKED_CTE + """,
c AS (
    SELECT run_id, max(operating_threshold) AS threshold, count(*) AS n, sum(label) AS p,
           avg((score - label) * (score - label)) AS brier,
           count_if(score >= operating_threshold AND label = 1) AS tp,
           count_if(score >= operating_threshold AND label = 0) AS fp,
           count_if(score < operating_threshold AND label = 1) AS fn,
           count_if(score < operating_threshold AND label = 0) AS tn
    FROM with_threshold GROUP BY run_id
)
SELECT c.run_id, CAST(n AS BIGINT) AS row_count, p / n::DOUBLE AS target_prevalence, threshold,
       CAST(tp + fp AS BIGINT) AS predicted_positive_count, (tp + fp) / n::DOUBLE AS predicted_positive_rate,
       r.roc_auc, r.pr_auc, brier AS brier_score,
       CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp)::DOUBLE END AS precision,
       CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn)::DOUBLE END AS recall,
       CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE 2 * tp / (2 * tp + fp + fn)::DOUBLE END AS f1,
       CAST(tn AS BIGINT) AS true_negative, CAST(fp AS BIGINT) AS false_positive,
       CAST(fn AS BIGINT) AS false_negative, CAST(tp AS BIGINT) AS true_positive
FROM c JOIN ranking r USING (run_id)
"""

SCORE_BY_CLASS = SCORED_ROWS_CTE + """
SELECT run_id, label AS actual_class, count(*) AS record_count, avg(score) AS average_predicted_probability
FROM scored GROUP BY run_id, label
"""

SCORE_PERCENTILES = SCORED_ROWS_CTE + """
SELECT run_id, CAST(unnest(ps) AS BIGINT) AS percentile, unnest(vs) AS score_value
FROM (
    SELECT run_id, [0, 25, 50, 75, 90, 95, 99, 100] AS ps,
           quantile_cont(score, [0.0, 0.25, 0.5, 0.75, 0.9, 0.95, 0.99, 1.0]) AS vs
    FROM scored GROUP BY run_id
)
"""

THRESHOLD_SWEEP = SCORED_ROWS_CTE + """,
grid AS (SELECT * FROM (VALUES (0.05), (0.075), (0.10), (0.125), (0.15), (0.175), (0.20), (0.225),
                               (0.25), (0.30), (0.40), (0.50)) t(threshold)),
c AS (
    SELECT s.run_id, g.threshold::DOUBLE AS threshold, count(*) AS n, sum(label) AS p,
           count_if(score >= g.threshold AND label = 1) AS tp,
           count_if(score >= g.threshold AND label = 0) AS fp
    FROM scored s CROSS JOIN grid g GROUP BY s.run_id, g.threshold
)
SELECT run_id, threshold, CAST(tp + fp AS BIGINT) AS predicted_positive_count,
       (tp + fp) / n::DOUBLE AS predicted_positive_rate,
       CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp)::DOUBLE END AS precision,
       CASE WHEN p = 0 THEN 0.0 ELSE tp / p::DOUBLE END AS recall,
       CASE WHEN tp + p = 0 AND fp = 0 THEN 0.0 ELSE 2 * tp / (tp + p + fp)::DOUBLE END AS f1,
       CAST(tp AS BIGINT) AS true_positive, CAST(fp AS BIGINT) AS false_positive,
       CAST(n - p - fp AS BIGINT) AS true_negative, CAST(p - tp AS BIGINT) AS false_negative,
       CASE WHEN p = 0 THEN 0.0 ELSE tp / p::DOUBLE END AS attrition_capture_rate
FROM c
"""

SELECT_THRESHOLD = THRESHOLD_SWEEP.replace(
    "FROM c\n",
    "FROM c\nQUALIFY row_number() OVER (PARTITION BY run_id ORDER BY f1 DESC, precision DESC, "
    "recall DESC, threshold DESC) = 1\n",
).replace(
    "SELECT run_id, threshold, CAST(tp + fp AS BIGINT) AS predicted_positive_count,\n"
    "       (tp + fp) / n::DOUBLE AS predicted_positive_rate,\n",
    "SELECT run_id, threshold,\n",
).replace(
    ",\n       CASE WHEN p = 0 THEN 0.0 ELSE tp / p::DOUBLE END AS attrition_capture_rate\n", "\n"
)

BANDED_CTE = """,
banded AS (
    SELECT run_id, employee_id, score, label,
           row_number() OVER (PARTITION BY run_id ORDER BY score DESC, employee_id) - 1 AS position,
           count(*) OVER (PARTITION BY run_id) AS n
    FROM scored
),
banded2 AS (SELECT *, (position * least(10, n)) // n + 1 AS risk_band FROM banded)
"""

EQUAL_COUNT_BINS = SCORED_ROWS_CTE + BANDED_CTE + """
SELECT run_id, employee_id, score, label, CAST(position AS BIGINT) AS position,
       CAST(risk_band AS BIGINT) AS risk_band
FROM banded2
"""

RISK_ANALYSIS_REPORT = SCORED_ROWS_CTE + BANDED_CTE + """,
b AS (
    SELECT run_id, risk_band, count(*) AS record_count, sum(label) AS attrition_cases,
           avg(score) AS average_predicted_probability
    FROM banded2 GROUP BY run_id, risk_band
),
c AS (
    SELECT *, sum(record_count) OVER (PARTITION BY run_id) AS n_all,
           sum(attrition_cases) OVER (PARTITION BY run_id) AS p_all,
           sum(record_count) OVER w AS cum_n, sum(attrition_cases) OVER w AS cum_p
    FROM b WINDOW w AS (PARTITION BY run_id ORDER BY risk_band ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT run_id, CAST(risk_band AS BIGINT) AS risk_band, CAST(record_count AS BIGINT) AS record_count,
       CAST(attrition_cases AS BIGINT) AS attrition_cases, average_predicted_probability,
       attrition_cases / record_count::DOUBLE AS observed_attrition_rate,
       record_count / n_all::DOUBLE AS population_share,
       CASE WHEN p_all > 0 THEN attrition_cases / p_all::DOUBLE ELSE 0.0 END AS band_attrition_capture_rate,
       CASE WHEN p_all > 0 THEN (attrition_cases / record_count::DOUBLE) / (p_all / n_all::DOUBLE) ELSE 0.0 END AS lift,
       CAST(cum_n AS BIGINT) AS cumulative_record_count, cum_n / n_all::DOUBLE AS cumulative_population_rate,
       CAST(cum_p AS BIGINT) AS cumulative_attrition_cases,
       CASE WHEN p_all > 0 THEN cum_p / p_all::DOUBLE ELSE 0.0 END AS cumulative_capture_rate,
       CASE WHEN p_all > 0 THEN (cum_p / p_all::DOUBLE) / (cum_n / n_all::DOUBLE) ELSE 0.0 END AS cumulative_lift
FROM c
"""

CUMULATIVE_GAINS = (
    "SELECT run_id, risk_band, cumulative_population_rate, cumulative_capture_rate, cumulative_lift "
    "FROM (" + RISK_ANALYSIS_REPORT + ")"
)

TOP_RISK_GROUPS = SCORED_ROWS_CTE + BANDED_CTE + """,
f AS (SELECT * FROM (VALUES (0.05), (0.10), (0.20)) t(fraction)),
k AS (
    SELECT b.*, f.fraction::DOUBLE AS fraction,
           greatest(1, ceil(b.n::DOUBLE * f.fraction::DOUBLE)) AS k,
           sum(label) OVER (PARTITION BY run_id, f.fraction) AS p_all
    FROM banded b CROSS JOIN f
)
SELECT run_id, fraction AS requested_top_percentage, CAST(count(*) AS BIGINT) AS record_count,
       count(*) / max(n)::DOUBLE AS actual_population_rate, CAST(sum(label) AS BIGINT) AS attrition_cases,
       CASE WHEN max(p_all) > 0 THEN sum(label) / max(p_all)::DOUBLE ELSE 0.0 END AS attrition_capture_rate,
       sum(label) / count(*)::DOUBLE AS observed_attrition_rate,
       avg(score) AS average_predicted_probability,
       CASE WHEN max(p_all) > 0 THEN (sum(label) / count(*)::DOUBLE) / (max(p_all) / max(n)::DOUBLE)
            ELSE 0.0 END AS lift
FROM k WHERE position < k GROUP BY run_id, fraction
"""

CALIBRATION_TABLE = SCORED_ROWS_CTE + """,
binned AS (
    SELECT run_id, score, label,
           (row_number() OVER (PARTITION BY run_id ORDER BY score, employee_id) - 1)
             * least(10, count(*) OVER (PARTITION BY run_id))
             // count(*) OVER (PARTITION BY run_id) + 1 AS calibration_bin
    FROM scored
)
SELECT run_id, CAST(calibration_bin AS BIGINT) AS calibration_bin, count(*) AS record_count,
       avg(score) AS average_predicted_probability, avg(label) AS observed_attrition_rate,
       avg(label) - avg(score) AS calibration_gap, abs(avg(label) - avg(score)) AS absolute_calibration_gap
FROM binned GROUP BY run_id, calibration_bin
"""

ROC_CURVE = SCORED_ROWS_CTE + RANKED_CTE + """
SELECT run_id, score AS threshold, fp / q_all AS fpr, tp / p_all AS tpr FROM cum
WHERE p_all > 0 AND q_all > 0
UNION ALL
SELECT DISTINCT run_id, NULL::DOUBLE, 0.0, 0.0 FROM cum WHERE p_all > 0 AND q_all > 0
"""

PR_CURVE = SCORED_ROWS_CTE + RANKED_CTE + """
SELECT run_id, score AS threshold, tp / p_all AS recall, tp / (tp + fp) AS precision FROM cum
WHERE p_all > 0
UNION ALL
SELECT DISTINCT run_id, NULL::DOUBLE, 0.0, 1.0 FROM cum WHERE p_all > 0
"""

SCORE_CONTRACT = SCORED_ROWS_CTE + """,
preds AS (SELECT DISTINCT ON (prediction_id) * FROM prediction_log)
SELECT p.run_id, count(*) AS record_count,
       count_if(c.employee_id IS NULL) AS missing_snapshot,
       count_if(p.score IS NULL) AS null_score,
       count_if(isnan(p.score)) AS nan_score,
       count_if(NOT isnan(p.score) AND (p.score < 0 OR p.score > 1)) AS out_of_range_score,
       count_if(c.employee_id IS NOT NULL AND (c.attrition_within_90_days IS NULL
                OR c.attrition_within_90_days NOT IN (0, 1))) AS bad_label,
       count_if(c.employee_id IS NOT NULL AND c.attrition_within_90_days IN (0, 1)
                AND p.score IS NOT NULL AND NOT isnan(p.score) AND p.score >= 0 AND p.score <= 1) AS valid_count
FROM preds p LEFT JOIN current_snapshots c ON p.employee_id = c.employee_id
GROUP BY p.run_id
"""

SCORE_COVERAGE = SCORED_ROWS_CTE + """,
cs AS (
    SELECT employee_id,
           CASE WHEN snapshot_date BETWEEN DATE '2026-04-01' AND DATE '2026-06-30' THEN 'Final Test'
                WHEN snapshot_date BETWEEN DATE '2026-01-01' AND DATE '2026-03-31' THEN 'Validation'
                WHEN snapshot_date <= DATE '2025-12-31' THEN 'Train' ELSE 'UNASSIGNED' END AS split
    FROM current_snapshots
),
preds AS (SELECT DISTINCT ON (prediction_id) * FROM prediction_log),
j AS (
    SELECT p.run_id, p.employee_id, cs.split, r.scope,
           cs.split IS NOT NULL AND (
               (r.scope = 'validation' AND cs.split = 'Validation') OR
               (r.scope = 'final_test' AND cs.split = 'Final Test') OR
               (r.scope = 'production' AND cs.split IN ('Final Test', 'UNASSIGNED'))) AS inside
    FROM preds p LEFT JOIN cs ON p.employee_id = cs.employee_id JOIN scoring_runs r ON p.run_id = r.run_id
)
SELECT r.run_id,
       (SELECT count(*) FROM cs WHERE (r.scope = 'validation' AND split = 'Validation')
            OR (r.scope = 'final_test' AND split = 'Final Test')
            OR (r.scope = 'production' AND split IN ('Final Test', 'UNASSIGNED'))) AS scope_rows,
       (SELECT count(DISTINCT employee_id) FROM j WHERE j.run_id = r.run_id AND inside) AS scored_in_scope,
       (SELECT count(*) FROM j WHERE j.run_id = r.run_id AND split IS NULL) AS orphan_predictions,
       (SELECT count(*) FROM j WHERE j.run_id = r.run_id AND split IS NOT NULL AND NOT inside)
           AS out_of_scope_predictions
FROM scoring_runs r
"""

SCORING_LATENCY_REPORT = """
WITH preds AS (SELECT DISTINCT ON (prediction_id) * FROM prediction_log),
l AS (
    SELECT run_id,
           (epoch_us(scored_at) - epoch_us(CAST(snapshot_date AS TIMESTAMP))) / 86400000000.0 AS lat
    FROM preds
)
SELECT run_id, count(*) AS prediction_count, count(lat) AS dated_count, min(lat) AS min_latency_days,
       max(lat) AS max_latency_days, avg(lat) AS mean_latency_days, count_if(lat > 14) AS late_count
FROM l GROUP BY run_id
"""
