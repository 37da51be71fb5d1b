-- Sex balance and survival gap per voyage.
WITH counts AS (
    SELECT voyage_id, Sex, count(*) AS n, avg(Survived) AS rate
    FROM voyage_manifest WHERE Sex IS NOT NULL GROUP BY voyage_id, Sex
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY voyage_id ORDER BY n DESC, Sex) AS k,
           sum(n) OVER (PARTITION BY voyage_id) AS total,
           round_even(rate * 1000, 0) / 1000 AS r3
    FROM counts
),
per AS (
    SELECT voyage_id,
           max(CASE WHEN k = 1 THEN Sex END) AS dominant_sex,
           max(n) / any_value(total) AS top,
           count(*) AS k_values, max(r3) - min(r3) AS spread
    FROM ranked GROUP BY voyage_id
),
voyages AS (SELECT voyage_id, count(*) AS n_rows FROM voyage_manifest GROUP BY voyage_id)
SELECT v.voyage_id, v.n_rows, p.dominant_sex,
       coalesce(round_even(p.top * 10000, 0) / 10000, 0.0) AS sex_share,
       coalesce(p.top > 0.70, false) AS biased,
       CASE WHEN coalesce(p.k_values, 0) < 2 THEN 0.0 ELSE round_even(p.spread * 10000, 0) / 10000 END AS survival_gap
FROM voyages v LEFT JOIN per p USING (voyage_id)
