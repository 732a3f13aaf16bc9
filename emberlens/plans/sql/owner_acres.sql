-- Records and acres per land owner, ranked by acres.
WITH rec AS (SELECT DISTINCT objectid, owner_descr, fire_size FROM fire_reports),
g AS (SELECT nullif(trim(owner_descr), '') AS owner, count(*) AS fires, coalesce(CAST(sum(CASE WHEN regexp_full_match(trim(fire_size), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(trim(fire_size) AS DECIMAL(38,10)) END) AS DOUBLE), 0.0) AS acres FROM rec GROUP BY 1)
SELECT owner, fires, acres, acres / sum(acres) OVER () AS acre_share, CAST(rank() OVER (ORDER BY acres DESC) AS INTEGER) AS rank FROM g
