-- First five exported rows by application and ingestion time.
SELECT CAST(row_number() OVER (ORDER BY application_id, ingested_at) AS INTEGER) AS row_number,
       application_id, branch_code, applicant_name, gender, nationality, decision, approved, ingested_at
FROM loan_decisions
ORDER BY application_id, ingested_at
LIMIT 5
