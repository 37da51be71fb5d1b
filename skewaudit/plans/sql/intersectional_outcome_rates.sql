-- Approval rate and share of every gender and age-band combination.
WITH used AS (
    SELECT gender, age_band, approved FROM loan_decisions
    WHERE gender IS NOT NULL AND age_band IS NOT NULL AND approved IS NOT NULL
)
SELECT gender, age_band, count(*) AS n_rows,
       round_even(avg(approved) * 1000, 0) / 1000 AS outcome_rate,
       round_even(count(*) / (SELECT count(*) FROM used) * 10000, 0) / 10000 AS share
FROM used GROUP BY gender, age_band
