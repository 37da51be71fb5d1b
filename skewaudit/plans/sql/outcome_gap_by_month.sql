-- Approval gap of each protected column per UTC month of submission.
WITH stacked AS (
    SELECT strftime(timezone('UTC', submitted_at), '%Y-%m') AS month, column_name, value, approved
    FROM (SELECT submitted_at, approved, gender, age_band, nationality, ethnicity, marital_status FROM loan_decisions)
    UNPIVOT (value FOR column_name IN (gender, age_band, nationality, ethnicity, marital_status))
),
rates AS (
    SELECT month, column_name, value, count(*) AS n, round_even(avg(approved) * 1000, 0) / 1000 AS rate
    FROM stacked WHERE value IS NOT NULL AND approved IS NOT NULL
    GROUP BY month, column_name, value
)
SELECT month, column_name, sum(n) AS n_rows, count(*) AS n_values,
       CASE WHEN count(*) < 2 THEN 0.0 ELSE round_even((max(rate) - min(rate)) * 10000, 0) / 10000 END AS outcome_gap
FROM rates GROUP BY month, column_name
