-- The ten largest records per state, ties by objectid.
WITH rec AS (SELECT DISTINCT objectid, state, fire_name, fire_size, fire_year FROM fire_reports),
t AS (SELECT *, CASE WHEN regexp_full_match(trim(fire_size), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(trim(fire_size) AS DOUBLE) END AS size FROM rec),
k AS (SELECT *, row_number() OVER (PARTITION BY state ORDER BY size DESC, objectid) AS position FROM t WHERE size IS NOT NULL)
SELECT state, CAST(position AS INTEGER) AS position, objectid, fire_name, size AS fire_size, fire_year FROM k WHERE position <= 10
