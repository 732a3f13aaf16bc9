-- Records per year and cause code, with the cause's share of the year.
WITH rec AS (SELECT DISTINCT objectid, fire_year, stat_cause_code FROM fire_reports),
t AS (SELECT CASE WHEN regexp_full_match(trim(fire_year), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(trunc(CAST(trim(fire_year) AS DOUBLE)) AS INTEGER) END AS year, CASE WHEN regexp_full_match(trim(stat_cause_code), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(trunc(CAST(trim(stat_cause_code) AS DOUBLE)) AS INTEGER) END AS cause_code FROM rec),
g AS (SELECT year, cause_code, count(*) AS fires FROM t WHERE year IS NOT NULL GROUP BY year, cause_code)
SELECT year, cause_code, fires, fires / sum(fires) OVER (PARTITION BY year) AS share FROM g
