-- Approval gap of each protected column over rows with value and outcome.
WITH stacked AS (
    SELECT column_name, value, approved
    FROM (SELECT approved, gender, age_band, marital_status, nationality, ethnicity, CAST(has_disability AS VARCHAR) AS has_disability
          FROM loan_decisions)
    UNPIVOT (value FOR column_name IN (gender, age_band, marital_status, nationality, ethnicity, has_disability))
),
rates AS (
    SELECT column_name, value, count(*) AS n, round_even(avg(approved) * 1000, 0) / 1000 AS rate
    FROM stacked WHERE value IS NOT NULL AND approved IS NOT NULL GROUP BY column_name, value
)
SELECT column_name, sum(n) AS n_rows,
       CASE WHEN count(*) < 2 THEN 0.0 ELSE round_even((max(rate) - min(rate)) * 10000, 0) / 10000 END AS outcome_gap
FROM rates GROUP BY column_name
