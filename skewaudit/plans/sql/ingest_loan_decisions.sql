-- Distinct exported rows, NaN income as null.
SELECT DISTINCT * REPLACE (CASE WHEN isnan(income) THEN NULL ELSE income END AS income)
FROM loan_decisions
