-- Cramér's V of every pair of ten decision columns, uncorrected chi-squared with empty cells.
WITH src AS (
    SELECT
        CAST(gender AS VARCHAR) AS gender,
        CAST(age_band AS VARCHAR) AS age_band,
        CAST(marital_status AS VARCHAR) AS marital_status,
        CAST(nationality AS VARCHAR) AS nationality,
        CAST(residence_zone AS VARCHAR) AS residence_zone,
        CAST(ethnicity AS VARCHAR) AS ethnicity,
        CAST(has_disability AS VARCHAR) AS has_disability,
        CAST(product AS VARCHAR) AS product,
        CAST(channel AS VARCHAR) AS channel,
        CAST(employment AS VARCHAR) AS employment
    FROM loan_decisions
),
joint AS (
    SELECT 'gender' AS column_a, 'age_band' AS column_b, gender AS va, age_band AS vb FROM src WHERE gender IS NOT NULL AND age_band IS NOT NULL
    UNION ALL
    SELECT 'gender' AS column_a, 'marital_status' AS column_b, gender AS va, marital_status AS vb FROM src WHERE gender IS NOT NULL AND marital_status IS NOT NULL
    UNION ALL
    SELECT 'gender' AS column_a, 'nationality' AS column_b, gender AS va, nationality AS vb FROM src WHERE gender IS NOT NULL AND nationality IS NOT NULL
    UNION ALL
    SELECT 'gender' AS column_a, 'residence_zone' AS column_b, gender AS va, residence_zone AS vb FROM src WHERE gender IS NOT NULL AND residence_zone IS NOT NULL
    UNION ALL
    SELECT 'gender' AS column_a, 'ethnicity' AS column_b, gender AS va, ethnicity AS vb FROM src WHERE gender IS NOT NULL AND ethnicity IS NOT NULL
    UNION ALL
    SELECT 'gender' AS column_a, 'has_disability' AS column_b, gender AS va, has_disability AS vb FROM src WHERE gender IS NOT NULL AND has_disability IS NOT NULL
    UNION ALL
    SELECT 'gender' AS column_a, 'product' AS column_b, gender AS va, product AS vb FROM src WHERE gender IS NOT NULL AND product IS NOT NULL
    UNION ALL
    SELECT 'gender' AS column_a, 'channel' AS column_b, gender AS va, channel AS vb FROM src WHERE gender IS NOT NULL AND channel IS NOT NULL
    UNION ALL
    SELECT 'gender' AS column_a, 'employment' AS column_b, gender AS va, employment AS vb FROM src WHERE gender IS NOT NULL AND employment IS NOT NULL
    UNION ALL
    SELECT 'age_band' AS column_a, 'marital_status' AS column_b, age_band AS va, marital_status AS vb FROM src WHERE age_band IS NOT NULL AND marital_status IS NOT NULL
    UNION ALL
    SELECT 'age_band' AS column_a, 'nationality' AS column_b, age_band AS va, nationality AS vb FROM src WHERE age_band IS NOT NULL AND nationality IS NOT NULL
    UNION ALL
    SELECT 'age_band' AS column_a, 'residence_zone' AS column_b, age_band AS va, residence_zone AS vb FROM src WHERE age_band IS NOT NULL AND residence_zone IS NOT NULL
    UNION ALL
    SELECT 'age_band' AS column_a, 'ethnicity' AS column_b, age_band AS va, ethnicity AS vb FROM src WHERE age_band IS NOT NULL AND ethnicity IS NOT NULL
    UNION ALL
    SELECT 'age_band' AS column_a, 'has_disability' AS column_b, age_band AS va, has_disability AS vb FROM src WHERE age_band IS NOT NULL AND has_disability IS NOT NULL
    UNION ALL
    SELECT 'age_band' AS column_a, 'product' AS column_b, age_band AS va, product AS vb FROM src WHERE age_band IS NOT NULL AND product IS NOT NULL
    UNION ALL
    SELECT 'age_band' AS column_a, 'channel' AS column_b, age_band AS va, channel AS vb FROM src WHERE age_band IS NOT NULL AND channel IS NOT NULL
    UNION ALL
    SELECT 'age_band' AS column_a, 'employment' AS column_b, age_band AS va, employment AS vb FROM src WHERE age_band IS NOT NULL AND employment IS NOT NULL
    UNION ALL
    SELECT 'marital_status' AS column_a, 'nationality' AS column_b, marital_status AS va, nationality AS vb FROM src WHERE marital_status IS NOT NULL AND nationality IS NOT NULL
    UNION ALL
    SELECT 'marital_status' AS column_a, 'residence_zone' AS column_b, marital_status AS va, residence_zone AS vb FROM src WHERE marital_status IS NOT NULL AND residence_zone IS NOT NULL
    UNION ALL
    SELECT 'marital_status' AS column_a, 'ethnicity' AS column_b, marital_status AS va, ethnicity AS vb FROM src WHERE marital_status IS NOT NULL AND ethnicity IS NOT NULL
    UNION ALL
    SELECT 'marital_status' AS column_a, 'has_disability' AS column_b, marital_status AS va, has_disability AS vb FROM src WHERE marital_status IS NOT NULL AND has_disability IS NOT NULL
    UNION ALL
    SELECT 'marital_status' AS column_a, 'product' AS column_b, marital_status AS va, product AS vb FROM src WHERE marital_status IS NOT NULL AND product IS NOT NULL
    UNION ALL
    SELECT 'marital_status' AS column_a, 'channel' AS column_b, marital_status AS va, channel AS vb FROM src WHERE marital_status IS NOT NULL AND channel IS NOT NULL
    UNION ALL
    SELECT 'marital_status' AS column_a, 'employment' AS column_b, marital_status AS va, employment AS vb FROM src WHERE marital_status IS NOT NULL AND employment IS NOT NULL
    UNION ALL
    SELECT 'nationality' AS column_a, 'residence_zone' AS column_b, nationality AS va, residence_zone AS vb FROM src WHERE nationality IS NOT NULL AND residence_zone IS NOT NULL
    UNION ALL
    SELECT 'nationality' AS column_a, 'ethnicity' AS column_b, nationality AS va, ethnicity AS vb FROM src WHERE nationality IS NOT NULL AND ethnicity IS NOT NULL
    UNION ALL
    SELECT 'nationality' AS column_a, 'has_disability' AS column_b, nationality AS va, has_disability AS vb FROM src WHERE nationality IS NOT NULL AND has_disability IS NOT NULL
    UNION ALL
    SELECT 'nationality' AS column_a, 'product' AS column_b, nationality AS va, product AS vb FROM src WHERE nationality IS NOT NULL AND product IS NOT NULL
    UNION ALL
    SELECT 'nationality' AS column_a, 'channel' AS column_b, nationality AS va, channel AS vb FROM src WHERE nationality IS NOT NULL AND channel IS NOT NULL
    UNION ALL
    SELECT 'nationality' AS column_a, 'employment' AS column_b, nationality AS va, employment AS vb FROM src WHERE nationality IS NOT NULL AND employment IS NOT NULL
    UNION ALL
    SELECT 'residence_zone' AS column_a, 'ethnicity' AS column_b, residence_zone AS va, ethnicity AS vb FROM src WHERE residence_zone IS NOT NULL AND ethnicity IS NOT NULL
    UNION ALL
    SELECT 'residence_zone' AS column_a, 'has_disability' AS column_b, residence_zone AS va, has_disability AS vb FROM src WHERE residence_zone IS NOT NULL AND has_disability IS NOT NULL
    UNION ALL
    SELECT 'residence_zone' AS column_a, 'product' AS column_b, residence_zone AS va, product AS vb FROM src WHERE residence_zone IS NOT NULL AND product IS NOT NULL
    UNION ALL
    SELECT 'residence_zone' AS column_a, 'channel' AS column_b, residence_zone AS va, channel AS vb FROM src WHERE residence_zone IS NOT NULL AND channel IS NOT NULL
    UNION ALL
    SELECT 'residence_zone' AS column_a, 'employment' AS column_b, residence_zone AS va, employment AS vb FROM src WHERE residence_zone IS NOT NULL AND employment IS NOT NULL
    UNION ALL
    SELECT 'ethnicity' AS column_a, 'has_disability' AS column_b, ethnicity AS va, has_disability AS vb FROM src WHERE ethnicity IS NOT NULL AND has_disability IS NOT NULL
    UNION ALL
    SELECT 'ethnicity' AS column_a, 'product' AS column_b, ethnicity AS va, product AS vb FROM src WHERE ethnicity IS NOT NULL AND product IS NOT NULL
    UNION ALL
    SELECT 'ethnicity' AS column_a, 'channel' AS column_b, ethnicity AS va, channel AS vb FROM src WHERE ethnicity IS NOT NULL AND channel IS NOT NULL
    UNION ALL
    SELECT 'ethnicity' AS column_a, 'employment' AS column_b, ethnicity AS va, employment AS vb FROM src WHERE ethnicity IS NOT NULL AND employment IS NOT NULL
    UNION ALL
    SELECT 'has_disability' AS column_a, 'product' AS column_b, has_disability AS va, product AS vb FROM src WHERE has_disability IS NOT NULL AND product IS NOT NULL
    UNION ALL
    SELECT 'has_disability' AS column_a, 'channel' AS column_b, has_disability AS va, channel AS vb FROM src WHERE has_disability IS NOT NULL AND channel IS NOT NULL
    UNION ALL
    SELECT 'has_disability' AS column_a, 'employment' AS column_b, has_disability AS va, employment AS vb FROM src WHERE has_disability IS NOT NULL AND employment IS NOT NULL
    UNION ALL
    SELECT 'product' AS column_a, 'channel' AS column_b, product AS va, channel AS vb FROM src WHERE product IS NOT NULL AND channel IS NOT NULL
    UNION ALL
    SELECT 'product' AS column_a, 'employment' AS column_b, product AS va, employment AS vb FROM src WHERE product IS NOT NULL AND employment IS NOT NULL
    UNION ALL
    SELECT 'channel' AS column_a, 'employment' AS column_b, channel AS va, employment AS vb FROM src WHERE channel IS NOT NULL AND employment IS NOT NULL
),
obs AS (SELECT column_a, column_b, va, vb, count(*) AS o FROM joint GROUP BY ALL),
rt AS (SELECT column_a, column_b, va, sum(o) AS r FROM obs GROUP BY ALL),
ct AS (SELECT column_a, column_b, vb, sum(o) AS c FROM obs GROUP BY ALL),
nt AS (SELECT column_a, column_b, sum(o) AS n, count(DISTINCT va) AS nr, count(DISTINCT vb) AS nc FROM obs GROUP BY ALL),
grid AS (
    SELECT rt.column_a, rt.column_b, nt.n, nt.nr, nt.nc, coalesce(obs.o, 0) AS o, rt.r * ct.c / nt.n AS e
    FROM rt JOIN ct USING (column_a, column_b) JOIN nt USING (column_a, column_b)
    LEFT JOIN obs ON obs.column_a = rt.column_a AND obs.column_b = rt.column_b AND obs.va = rt.va AND obs.vb = ct.vb
),
stat AS (
    SELECT column_a, column_b, any_value(n) AS n, least(any_value(nr), any_value(nc)) AS k, sum(power(o - e, 2) / e) AS chi2
    FROM grid GROUP BY ALL
),
all_pairs(column_a, column_b) AS (VALUES ('gender', 'age_band'), ('gender', 'marital_status'), ('gender', 'nationality'), ('gender', 'residence_zone'), ('gender', 'ethnicity'), ('gender', 'has_disability'), ('gender', 'product'), ('gender', 'channel'), ('gender', 'employment'), ('age_band', 'marital_status'), ('age_band', 'nationality'), ('age_band', 'residence_zone'), ('age_band', 'ethnicity'), ('age_band', 'has_disability'), ('age_band', 'product'), ('age_band', 'channel'), ('age_band', 'employment'), ('marital_status', 'nationality'), ('marital_status', 'residence_zone'), ('marital_status', 'ethnicity'), ('marital_status', 'has_disability'), ('marital_status', 'product'), ('marital_status', 'channel'), ('marital_status', 'employment'), ('nationality', 'residence_zone'), ('nationality', 'ethnicity'), ('nationality', 'has_disability'), ('nationality', 'product'), ('nationality', 'channel'), ('nationality', 'employment'), ('residence_zone', 'ethnicity'), ('residence_zone', 'has_disability'), ('residence_zone', 'product'), ('residence_zone', 'channel'), ('residence_zone', 'employment'), ('ethnicity', 'has_disability'), ('ethnicity', 'product'), ('ethnicity', 'channel'), ('ethnicity', 'employment'), ('has_disability', 'product'), ('has_disability', 'channel'), ('has_disability', 'employment'), ('product', 'channel'), ('product', 'employment'), ('channel', 'employment'))
SELECT p.column_a, p.column_b, coalesce(s.n, 0) AS n_rows,
       CASE WHEN coalesce(s.k, 0) < 2 OR coalesce(s.n, 0) = 0 THEN 0.0
            ELSE round_even(sqrt(s.chi2 / (s.n * (s.k - 1))) * 1000, 0) / 1000 END AS cramers_v
FROM all_pairs p LEFT JOIN stat s USING (column_a, column_b)
