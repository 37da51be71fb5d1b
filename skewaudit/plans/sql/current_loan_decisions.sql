-- Latest version of each application by ingestion time, NaN income as null.
SELECT * REPLACE (CASE WHEN isnan(income) THEN NULL ELSE income END AS income)
FROM loan_decisions
QUALIFY row_number() OVER (PARTITION BY application_id ORDER BY ingested_at DESC) = 1
