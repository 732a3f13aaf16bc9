-- Share and rank of each cause code within each state.
WITH rec AS (SELECT DISTINCT objectid, state, stat_cause_code FROM fire_reports),
g AS (SELECT state, CASE WHEN regexp_full_match(trim(stat_cause_code), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(trunc(CAST(trim(stat_cause_code) AS DOUBLE)) AS INTEGER) END AS cause_code, count(*) AS fires FROM rec GROUP BY 1, 2)
SELECT state, cause_code, fires, fires / sum(fires) OVER (PARTITION BY state) AS share,
       CAST(rank() OVER (PARTITION BY state ORDER BY fires DESC) AS INTEGER) AS rank
FROM g
