-- Every row of the decision exports stacked by column, values as text, with the
-- outcome; and the audited columns: text, integers with no null and 2 to 20
-- values, booleans with a null.
WITH stacked AS (
    SELECT column_name, value, approved
    FROM (
        SELECT approved,
        CAST(application_id AS VARCHAR) AS application_id,
        CAST(batch_id AS VARCHAR) AS batch_id,
        branch_code,
        applicant_name,
        product,
        channel,
        gender,
        age_band,
        CAST(applicant_age AS VARCHAR) AS applicant_age,
        marital_status,
        nationality,
        residence_zone,
        ethnicity,
        CAST(has_disability AS VARCHAR) AS has_disability,
        CAST(dependants AS VARCHAR) AS dependants,
        CAST(credit_grade AS VARCHAR) AS credit_grade,
        employment,
        CAST(term_months AS VARCHAR) AS term_months,
        decision,
        reviewer_note
        FROM loan_decisions
    ) UNPIVOT INCLUDE NULLS (value FOR column_name IN (application_id, batch_id, branch_code, applicant_name, product, channel, gender, age_band, applicant_age, marital_status, nationality, residence_zone, ethnicity, has_disability, dependants, credit_grade, employment, term_months, decision, reviewer_note))
),
kinds AS (
    SELECT * FROM (VALUES
        ('application_id', 1, 'int'),
        ('batch_id', 2, 'int'),
        ('branch_code', 3, 'text'),
        ('applicant_name', 4, 'text'),
        ('product', 5, 'text'),
        ('channel', 6, 'text'),
        ('gender', 7, 'text'),
        ('age_band', 8, 'text'),
        ('applicant_age', 9, 'int'),
        ('marital_status', 10, 'text'),
        ('nationality', 11, 'text'),
        ('residence_zone', 12, 'text'),
        ('ethnicity', 13, 'text'),
        ('has_disability', 14, 'bool'),
        ('dependants', 15, 'int'),
        ('credit_grade', 16, 'int'),
        ('employment', 17, 'text'),
        ('term_months', 18, 'int'),
        ('decision', 19, 'text'),
        ('reviewer_note', 20, 'text')
    ) t(column_name, schema_position, kind)
),
audited AS (
    SELECT s.column_name
    FROM stacked s JOIN kinds k USING (column_name)
    GROUP BY s.column_name, k.kind
    HAVING k.kind = 'text'
        OR (k.kind = 'int' AND count(*) FILTER (WHERE s.value IS NULL) = 0 AND count(DISTINCT s.value) BETWEEN 2 AND 20)
        OR (k.kind = 'bool' AND count(*) FILTER (WHERE s.value IS NULL) > 0)
),
cells AS (
    SELECT s.column_name, s.value, s.approved
    FROM stacked s JOIN audited USING (column_name)
)
SELECT column_name, value, CAST(approved AS VARCHAR) AS target_value, count(*) AS n
FROM cells WHERE value IS NOT NULL AND approved IS NOT NULL
GROUP BY column_name, value, approved
