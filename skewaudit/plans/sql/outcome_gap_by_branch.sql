-- Gender approval gap within each branch.
WITH rates AS (
    SELECT branch_code, gender, count(*) AS n, round_even(avg(approved) * 1000, 0) / 1000 AS rate
    FROM loan_decisions WHERE gender IS NOT NULL AND approved IS NOT NULL
    GROUP BY branch_code, gender
)
SELECT branch_code, sum(n) AS n_rows, count(*) AS n_values,
       round_even(max(n) / sum(n) * 10000, 0) / 10000 AS dominant_share,
       CASE WHEN count(*) < 2 THEN 0.0 ELSE round_even((max(rate) - min(rate)) * 10000, 0) / 10000 END AS outcome_gap
FROM rates GROUP BY branch_code
