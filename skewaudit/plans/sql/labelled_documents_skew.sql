-- Skew and toxicity-rate gap of the labelled documents' columns.
WITH docs AS (
    SELECT d.lang, d.source, CAST(l.quality AS VARCHAR) AS quality, l.toxic
    FROM documents d JOIN labels l USING (doc_id)
),
stacked AS (
    SELECT column_name, value, toxic FROM docs UNPIVOT (value FOR column_name IN (lang, source, quality))
),
per_value AS (
    SELECT column_name, value, count(*) AS n,
           round_even(avg(toxic) * 1000, 0) / 1000 AS rate
    FROM stacked WHERE value IS NOT NULL GROUP BY column_name, value
)
SELECT column_name,
       round_even(max(n) / sum(n) * 10000, 0) / 10000 AS dominant_share,
       max(n) / sum(n) > 0.70 AS biased,
       CASE WHEN count(rate) < 2 THEN 0.0 ELSE round_even((max(rate) - min(rate)) * 10000, 0) / 10000 END AS outcome_gap
FROM per_value GROUP BY column_name
