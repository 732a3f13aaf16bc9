-- Calendar days from discovery to containment per size class.
WITH rec AS (SELECT DISTINCT objectid, fire_size_class, cont_date, discovery_date FROM fire_reports),
t AS (SELECT fire_size_class, CASE WHEN regexp_full_match(trim(cont_date), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(trim(cont_date) AS DOUBLE) END - CASE WHEN regexp_full_match(trim(discovery_date), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(trim(discovery_date) AS DOUBLE) END + 1.0 AS days FROM rec)
SELECT fire_size_class, count(*) AS fires, sum(days) / count(*) AS mean_days, min(days) AS min_days, max(days) AS max_days,
       count(*) FILTER (WHERE days > 1) / count(*) AS multi_day_share
FROM t WHERE days IS NOT NULL GROUP BY fire_size_class
