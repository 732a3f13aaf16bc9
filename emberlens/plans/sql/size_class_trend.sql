-- Records and acres per size class per year, with the class's share of the year's records.
WITH rec AS (SELECT DISTINCT objectid, fire_year, fire_size_class, fire_size FROM fire_reports),
t AS (SELECT CASE WHEN regexp_full_match(trim(fire_year), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(trunc(CAST(trim(fire_year) AS DOUBLE)) AS INTEGER) END AS year,
             fire_size_class,
             CASE WHEN regexp_full_match(trim(fire_size), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(trim(fire_size) AS DECIMAL(38,10)) END AS size
      FROM rec),
g AS (SELECT year, fire_size_class, count(*) AS fires, coalesce(CAST(sum(size) AS DOUBLE), 0.0) AS acres FROM t WHERE year IS NOT NULL GROUP BY 1, 2)
SELECT year, fire_size_class, fires, acres, fires / sum(fires) OVER (PARTITION BY year) AS share FROM g
