-- Missing values (null, or NaN in the floating column) per column of the decision exports.
WITH counts AS (
    SELECT count(*) AS n_rows,
    count(*) FILTER (WHERE application_id IS NULL) AS application_id,
    count(*) FILTER (WHERE batch_id IS NULL) AS batch_id,
    count(*) FILTER (WHERE branch_code IS NULL) AS branch_code,
    count(*) FILTER (WHERE applicant_name IS NULL) AS applicant_name,
    count(*) FILTER (WHERE product IS NULL) AS product,
    count(*) FILTER (WHERE channel IS NULL) AS channel,
    count(*) FILTER (WHERE gender IS NULL) AS gender,
    count(*) FILTER (WHERE age_band IS NULL) AS age_band,
    count(*) FILTER (WHERE applicant_age IS NULL) AS applicant_age,
    count(*) FILTER (WHERE marital_status IS NULL) AS marital_status,
    count(*) FILTER (WHERE nationality IS NULL) AS nationality,
    count(*) FILTER (WHERE residence_zone IS NULL) AS residence_zone,
    count(*) FILTER (WHERE ethnicity IS NULL) AS ethnicity,
    count(*) FILTER (WHERE has_disability IS NULL) AS has_disability,
    count(*) FILTER (WHERE dependants IS NULL) AS dependants,
    count(*) FILTER (WHERE credit_grade IS NULL) AS credit_grade,
    count(*) FILTER (WHERE employment IS NULL) AS employment,
    count(*) FILTER (WHERE income IS NULL OR isnan(income)) AS income,
    count(*) FILTER (WHERE amount IS NULL) AS amount,
    count(*) FILTER (WHERE term_months IS NULL) AS term_months,
    count(*) FILTER (WHERE submitted_at IS NULL) AS submitted_at,
    count(*) FILTER (WHERE decided_at IS NULL) AS decided_at,
    count(*) FILTER (WHERE ingested_at IS NULL) AS ingested_at,
    count(*) FILTER (WHERE decision IS NULL) AS decision,
    count(*) FILTER (WHERE approved IS NULL) AS approved,
    count(*) FILTER (WHERE reviewer_note IS NULL) AS reviewer_note
    FROM loan_decisions
),
long AS (
    SELECT n_rows, column_name, n_missing
    FROM counts UNPIVOT (n_missing FOR column_name IN (application_id, batch_id, branch_code, applicant_name, product, channel, gender, age_band, applicant_age, marital_status, nationality, residence_zone, ethnicity, has_disability, dependants, credit_grade, employment, income, amount, term_months, submitted_at, decided_at, ingested_at, decision, approved, reviewer_note))
)
SELECT column_name, CASE WHEN n_rows > 0 THEN round_even(n_missing / n_rows * 10000, 0) / 10000 ELSE 0.0 END AS missing_rate
FROM long
