-- Hiring rate per value of each screening attribute, boolean outcome.
WITH stacked AS (
    SELECT column_name, value, hired
    FROM (SELECT hired, gender, race, religion, age_group, marital_status, CAST(referral AS VARCHAR) AS referral, education
          FROM candidate_screenings)
    UNPIVOT (value FOR column_name IN (gender, race, religion, age_group, marital_status, referral, education))
)
SELECT column_name, value, count(hired) AS n_outcome,
       round_even(avg(CAST(hired AS DOUBLE)) * 1000, 0) / 1000 AS outcome_rate
FROM stacked WHERE value IS NOT NULL
GROUP BY column_name, value
