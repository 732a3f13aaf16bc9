-- Area burned per year, with the mean and the largest fire of the year.
WITH rec AS (SELECT DISTINCT objectid, fire_year, fire_size FROM fire_reports),
t AS (SELECT objectid, CASE WHEN regexp_full_match(trim(fire_year), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(trunc(CAST(trim(fire_year) AS DOUBLE)) AS INTEGER) END AS year, CASE WHEN regexp_full_match(trim(fire_size), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(trim(fire_size) AS DOUBLE) END AS size, CASE WHEN regexp_full_match(trim(fire_size), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(trim(fire_size) AS DECIMAL(38,10)) END AS dsize FROM rec),
v AS (SELECT * FROM t WHERE year IS NOT NULL AND size IS NOT NULL),
g AS (SELECT year, count(*) AS fires, coalesce(CAST(sum(dsize) AS DOUBLE), 0.0) AS acres, max(size) AS max_acres FROM v GROUP BY year),
top AS (SELECT year, objectid AS largest_objectid FROM (
          SELECT year, objectid, row_number() OVER (PARTITION BY year ORDER BY size DESC, objectid) AS rn FROM v) WHERE rn = 1)
SELECT g.year, fires, acres, acres / fires AS mean_acres, max_acres, largest_objectid FROM g JOIN top USING (year)
