-- Records and acres per size class within each state.
WITH rec AS (SELECT DISTINCT objectid, state, fire_size_class, fire_size FROM fire_reports),
g AS (SELECT state, fire_size_class, count(*) AS fires, coalesce(CAST(sum(CASE WHEN regexp_full_match(trim(fire_size), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(trim(fire_size) AS DECIMAL(38,10)) END) AS DOUBLE), 0.0) AS acres FROM rec GROUP BY 1, 2)
SELECT state, fire_size_class, fires, acres, fires / sum(fires) OVER (PARTITION BY state) AS share FROM g
