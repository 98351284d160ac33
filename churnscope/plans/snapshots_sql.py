"""Reference SQL for the snapshot, split and error reports, used as an independent check in tests.

Complete DuckDB queries over the tables registered as views under their own names.
"""

from churnscope.plans.scoring_sql import SCORED_ROWS_CTE

SPLIT_CTE = """,
with_split AS (
    SELECT *,
           CASE WHEN snapshot_date BETWEEN DATE '2026-04-01' AND DATE '2026-06-30' THEN 'Final Test'
                WHEN snapshot_date BETWEEN DATE '2026-01-01' AND DATE '2026-03-31' THEN 'Validation'
                WHEN snapshot_date <= DATE '2025-12-31' THEN 'Train' ELSE 'UNASSIGNED' END AS split
    FROM current_snapshots
)
"""

ASSIGN_SPLIT = SCORED_ROWS_CTE + SPLIT_CTE + """
SELECT employee_id, snapshot_date, split FROM with_split
"""

SPLIT_SUMMARY = SCORED_ROWS_CTE + SPLIT_CTE + """
SELECT split, count(*) AS record_count,
       count_if(attrition_within_90_days IN (0, 1)) AS labelled_count,
       count_if(attrition_within_90_days = 1) AS positive_count,
       CASE WHEN count_if(attrition_within_90_days IN (0, 1)) > 0
            THEN count_if(attrition_within_90_days = 1) / count_if(attrition_within_90_days IN (0, 1))::DOUBLE
       END AS prevalence,
       min(snapshot_date) AS start_date, max(snapshot_date) AS end_date
FROM with_split GROUP BY split
"""

OVERVIEW_CHART_DATA = SCORED_ROWS_CTE + SPLIT_CTE + """
SELECT CAST(date_trunc('month', snapshot_date) AS DATE) AS snapshot_month, split, count(*) AS record_count
FROM with_split GROUP BY 1, 2
"""

LABEL_MATURITY_REPORT = SCORED_ROWS_CTE + """
SELECT CAST(date_trunc('month', snapshot_date) AS DATE) AS snapshot_month, count(*) AS record_count,
       count_if(attrition_within_90_days IN (0, 1)) AS labelled_count,
       count_if(attrition_within_90_days IS NULL) AS pending_count,
       count_if(attrition_within_90_days = 1) AS positive_count,
       CASE WHEN count_if(attrition_within_90_days IN (0, 1)) > 0
            THEN count_if(attrition_within_90_days = 1) / count_if(attrition_within_90_days IN (0, 1))::DOUBLE
       END AS prevalence
FROM current_snapshots GROUP BY 1
"""

INSPECT_SNAPSHOTS = SCORED_ROWS_CTE + """
SELECT count(*) AS row_count, 27::BIGINT AS column_count, min(snapshot_date) AS min_snapshot_date,
       max(snapshot_date) AS max_snapshot_date,
       count_if(attrition_within_90_days IN (0, 1)) AS labelled_count,
       CASE WHEN count_if(attrition_within_90_days IN (0, 1)) > 0
            THEN count_if(attrition_within_90_days = 1) / count_if(attrition_within_90_days IN (0, 1))::DOUBLE
       END AS target_rate
FROM current_snapshots
"""

VALUE_COUNTS = SCORED_ROWS_CTE + """,
cells AS (
    SELECT 'attrition_within_90_days' AS column_name, CAST(attrition_within_90_days AS VARCHAR) AS value
    FROM current_snapshots
    UNION ALL SELECT 'department', department FROM current_snapshots
    UNION ALL SELECT 'job_family', job_family FROM current_snapshots
    UNION ALL SELECT 'job_level', job_level FROM current_snapshots
    UNION ALL SELECT 'location', location FROM current_snapshots
    UNION ALL SELECT 'employment_type', employment_type FROM current_snapshots
),
counts AS (SELECT column_name, value, count(*) AS record_count FROM cells WHERE value IS NOT NULL GROUP BY 1, 2)
SELECT column_name, value, record_count,
       record_count / sum(record_count) OVER (PARTITION BY column_name)::DOUBLE AS share
FROM counts
"""

DATA_CONTRACT = """
WITH s AS (
    SELECT count(*) AS n, count(DISTINCT employee_id) AS ids,
           count_if(attrition_within_90_days IS NOT NULL AND attrition_within_90_days NOT IN (0, 1)) AS bad_target,
           count_if(engagement_score IS NULL OR isnan(engagement_score) OR engagement_score < 0
                    OR engagement_score > 100) AS bad_range
    FROM employee_snapshots
),
rules AS (
    SELECT 1::BIGINT AS rule_order, 'missing_columns' AS rule,
           (SELECT count(*) FROM column_catalog WHERE required AND column_name NOT IN
               (SELECT column_name FROM information_schema.columns
                WHERE table_name = 'employee_snapshots'))::BIGINT AS violations
    UNION ALL SELECT 2, 'empty_table', CASE WHEN n = 0 THEN 1 ELSE 0 END FROM s
    UNION ALL SELECT 3, 'duplicate_id', n - ids FROM s
    UNION ALL SELECT 4, 'non_binary_target', bad_target FROM s
    UNION ALL SELECT 5, 'engagement_range', bad_range FROM s
)
SELECT rule_order, rule, violations, violations = 0 AS passed FROM rules
"""

LATE_ARRIVAL_REPORT = """
WITH d AS (
    SELECT CAST(try_strptime(snapshot_date, '%Y-%m-%d') AS DATE) AS d, loaded_at
    FROM employee_snapshots
    WHERE regexp_full_match(coalesce(snapshot_date, ''), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
      AND try_strptime(snapshot_date, '%Y-%m-%d') IS NOT NULL
),
l AS (
    SELECT d, (epoch_us(loaded_at) - epoch_us(CAST(d AS TIMESTAMP))) / 86400000000.0 AS lag FROM d
)
SELECT CAST(date_trunc('month', d) AS DATE) AS snapshot_month, count(*) AS record_count,
       count_if(lag > 30) AS late_count, count_if(lag > 30) / count(*)::DOUBLE AS late_share,
       max(lag) AS max_lag_days
FROM l GROUP BY 1
"""

LEAKAGE_CONSISTENCY = SCORED_ROWS_CTE + """,
t AS (
    SELECT *, CAST(try_strptime(termination_date, '%Y-%m-%d') AS DATE) AS td,
           regexp_full_match(coalesce(termination_date, ''), '[0-9]{4}-[0-9]{2}-[0-9]{2}') AS iso
    FROM current_snapshots
)
SELECT coalesce(CAST(attrition_within_90_days AS VARCHAR), 'null') AS target_value, count(*) AS record_count,
       count_if(termination_date IS NOT NULL) AS with_termination_date,
       count_if(iso AND td IS NOT NULL AND td >= snapshot_date AND td <= snapshot_date + INTERVAL 90 DAY)
           AS termination_within_horizon,
       count_if(exit_interview_complete = 1) AS exit_interview_done,
       count_if(final_pay_indicator = 1) AS final_pay_done,
       count_if(termination_reason IS NOT NULL) AS with_reason
FROM t GROUP BY 1
"""

ERROR_TABLE = SCORED_ROWS_CTE + """
SELECT run_id, employee_id, snapshot_date, department, job_family, job_level, location, employment_type,
       label AS actual_target, score AS predicted_probability,
       CAST(score >= operating_threshold AS BIGINT) AS predicted_class, operating_threshold,
       abs(score - operating_threshold) AS distance_from_threshold,
       CAST(score >= operating_threshold AS BIGINT) = label AS prediction_correct,
       CASE WHEN score >= operating_threshold AND label = 1 THEN 'TRUE_POSITIVE'
            WHEN score < operating_threshold AND label = 0 THEN 'TRUE_NEGATIVE'
            WHEN score >= operating_threshold THEN 'FALSE_POSITIVE' ELSE 'FALSE_NEGATIVE' END AS error_category
FROM with_threshold
"""

ERROR_SUMMARY = SCORED_ROWS_CTE + """
SELECT run_id, count(*) AS row_count,
       count_if(score >= operating_threshold AND label = 1) AS true_positive,
       count_if(score < operating_threshold AND label = 0) AS true_negative,
       count_if(score >= operating_threshold AND label = 0) AS false_positive,
       count_if(score < operating_threshold AND label = 1) AS false_negative,
       count_if((score >= operating_threshold) <> (label = 1)) AS error_count
FROM with_threshold GROUP BY run_id
"""

HOLDOUT_LOCK_CHECK = """
SELECT run_id,
       (status IS NOT DISTINCT FROM 'LOCKED_BEFORE_FINAL_TEST')
       AND (test_used_for_selection IS NOT DISTINCT FROM false)
       AND coalesce(operating_threshold BETWEEN 0 AND 1, false) AS lock_valid,
       CASE WHEN status IS DISTINCT FROM 'LOCKED_BEFORE_FINAL_TEST' THEN 'status'
            WHEN test_used_for_selection IS DISTINCT FROM false THEN 'test_used_for_selection'
            WHEN NOT coalesce(operating_threshold BETWEEN 0 AND 1, false) THEN 'threshold' END AS reason
FROM scoring_runs
"""
