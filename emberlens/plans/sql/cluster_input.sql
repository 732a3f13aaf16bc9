-- Typed location, whole-acre size and day-of-year duration rows for clustering.
WITH t AS (
  SELECT objectid, CASE WHEN regexp_full_match(trim(latitude), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(trim(latitude) AS FLOAT) END AS latitude, CASE WHEN regexp_full_match(trim(longitude), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(trim(longitude) AS FLOAT) END AS longitude, CASE WHEN regexp_full_match(trim(fire_size), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(trunc(CAST(trim(fire_size) AS DOUBLE)) AS INTEGER) END AS fire_size,
         TRY_CAST(CAST(CASE WHEN regexp_full_match(trim(cont_doy), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(trunc(CAST(trim(cont_doy) AS DOUBLE)) AS INTEGER) END AS BIGINT) - CASE WHEN regexp_full_match(trim(discovery_doy), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(trunc(CAST(trim(discovery_doy) AS DOUBLE)) AS INTEGER) END + 1 AS INTEGER) AS duration
  FROM fire_reports)
SELECT * FROM t WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND fire_size IS NOT NULL AND duration IS NOT NULL
