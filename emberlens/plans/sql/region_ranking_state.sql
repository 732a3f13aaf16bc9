-- States ranked by records, with share and acres.
WITH rec AS (SELECT DISTINCT objectid, state, fire_size FROM fire_reports),
g AS (
  SELECT state, count(*) AS fires,
         coalesce(CAST(sum(CASE WHEN regexp_full_match(trim(fire_size), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(trim(fire_size) AS DECIMAL(38,10)) END) AS DOUBLE), 0.0) AS acres
  FROM rec GROUP BY state)
SELECT state, fires, fires / sum(fires) OVER () AS share, acres, CAST(rank() OVER (ORDER BY fires DESC) AS INTEGER) AS rank FROM g
