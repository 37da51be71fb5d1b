-- Decisions and approvals per UTC decision month and gender (null gender its own group).
SELECT strftime(timezone('UTC', decided_at), '%Y-%m') AS month, gender,
       count(*) AS n_decided, count(*) FILTER (WHERE approved = 1) AS n_approved,
       round_even(count(*) FILTER (WHERE approved = 1) / count(*) * 10000, 0) / 10000 AS approval_rate
FROM loan_decisions WHERE decided_at IS NOT NULL AND approved IS NOT NULL
GROUP BY ALL
