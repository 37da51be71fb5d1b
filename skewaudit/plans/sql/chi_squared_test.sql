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
),
obs AS (
    SELECT column_name, value, CAST(approved AS VARCHAR) AS tv, count(*) AS o
    FROM cells WHERE value IS NOT NULL AND approved IS NOT NULL
    GROUP BY column_name, value, approved
),
rt AS (SELECT column_name, value, sum(o) AS r FROM obs GROUP BY column_name, value),
ct AS (SELECT column_name, tv, sum(o) AS c FROM obs GROUP BY column_name, tv),
nt AS (SELECT column_name, sum(o) AS n, count(DISTINCT value) AS nr, count(DISTINCT tv) AS nc FROM obs GROUP BY column_name),
grid AS (
    SELECT rt.column_name, rt.r, ct.c, nt.n, nt.nr, nt.nc, coalesce(obs.o, 0) AS o, rt.r * ct.c / nt.n AS e
    FROM rt JOIN ct USING (column_name) JOIN nt USING (column_name)
    LEFT JOIN obs ON obs.column_name = rt.column_name AND obs.value = rt.value AND obs.tv = ct.tv
),
stat AS (
    SELECT column_name, any_value(nr) AS nr, any_value(nc) AS nc,
           sum(CASE WHEN nr = 2 AND nc = 2 THEN power(greatest(abs(o - e) - 0.5, 0), 2) / e
                    ELSE power(o - e, 2) / e END) AS chi2
    FROM grid GROUP BY column_name
),
tested AS (
    SELECT column_name, chi2, CAST((nr - 1) * (nc - 1) AS BIGINT) AS dof
    FROM stat WHERE nr >= 2 AND nc >= 2
),
-- Upper tail of chi-squared: 1 - sum_j exp((a + j) ln h - h - lgamma(a + j + 1)), a = dof / 2, h = chi2 / 2.
terms AS (
    SELECT t.column_name, sum(exp((t.dof / 2.0 + j.range) * ln(t.chi2 / 2.0) - t.chi2 / 2.0 - lgamma(t.dof / 2.0 + j.range + 1))) AS lower_sum
    FROM tested t, range(0, CAST(greatest(t.chi2 / 2.0 - t.dof / 2.0, 0) + 10 * sqrt(t.chi2 / 2.0) + 50 AS BIGINT)) j
    WHERE t.chi2 > 0
    GROUP BY t.column_name
),
p AS (
    SELECT t.column_name, t.chi2, t.dof,
           CASE WHEN t.chi2 = 0 THEN 1.0
                WHEN t.chi2 > t.dof + 2 * sqrt(30.0 * t.dof) + 60 THEN 0.0
                ELSE least(greatest(1 - s.lower_sum, 0.0), 1.0) END AS q
    FROM tested t LEFT JOIN terms s USING (column_name)
)
SELECT a.column_name, p.chi2 AS statistic, coalesce(p.dof, 0) AS dof,
       round_even(p.q * 100000, 0) / 100000 AS p_value,
       round_even(p.q * 100000, 0) / 100000 < 0.05 AS significant
FROM audited a LEFT JOIN p USING (column_name)
