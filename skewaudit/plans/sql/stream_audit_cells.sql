-- Joint counts of column values (as text, nulls kept) with the outcome (as text, nulls kept).
SELECT column_name, value, CAST(approved AS VARCHAR) AS target_value, count(*) AS n
FROM (
    SELECT approved, gender, age_band, marital_status, nationality, residence_zone, ethnicity,
           CAST(has_disability AS VARCHAR) AS has_disability, CAST(dependants AS VARCHAR) AS dependants,
           CAST(credit_grade AS VARCHAR) AS credit_grade, product, channel, employment,
           CAST(term_months AS VARCHAR) AS term_months, decision
    FROM loan_decisions
) UNPIVOT INCLUDE NULLS (value FOR column_name IN (gender, age_band, marital_status, nationality, residence_zone,
    ethnicity, has_disability, dependants, credit_grade, product, channel, employment, term_months, decision))
GROUP BY ALL
