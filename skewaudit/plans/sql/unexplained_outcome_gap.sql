-- Outcome of each protected value against the mean of all applications of the same credit grade and product.
WITH decided AS (
    SELECT *, avg(CAST(approved AS DOUBLE)) OVER (PARTITION BY credit_grade, product) AS expected
    FROM loan_decisions WHERE approved IS NOT NULL
), stacked AS (
    SELECT 'gender' AS column_name, gender AS value, approved, expected FROM decided
    UNION ALL SELECT 'age_band', age_band, approved, expected FROM decided
    UNION ALL SELECT 'marital_status', marital_status, approved, expected FROM decided
    UNION ALL SELECT 'nationality', nationality, approved, expected FROM decided
    UNION ALL SELECT 'ethnicity', ethnicity, approved, expected FROM decided
    UNION ALL SELECT 'has_disability', CAST(has_disability AS VARCHAR), approved, expected FROM decided
), rates AS (
    SELECT column_name, value, count(*) AS n_rows, round_even(avg(CAST(approved AS DOUBLE)), 3) AS outcome_rate, round_even(avg(expected), 3) AS expected_rate
    FROM stacked WHERE value IS NOT NULL GROUP BY ALL
)
SELECT *, round_even(outcome_rate - expected_rate, 4) AS unexplained_gap FROM rates
