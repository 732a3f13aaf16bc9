-- Records with a missing, unparseable, zero or out-of-country location.
WITH rec AS (SELECT DISTINCT objectid, state, latitude, longitude FROM fire_reports),
t AS (SELECT *,
        CASE WHEN regexp_full_match(trim(latitude), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(trim(latitude) AS DOUBLE) END AS lat,
        CASE WHEN regexp_full_match(trim(longitude), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(trim(longitude) AS DOUBLE) END AS lon
      FROM rec),
p AS (
  SELECT objectid, state, latitude, longitude,
         CASE WHEN coalesce(trim(latitude), '') = '' OR coalesce(trim(longitude), '') = '' THEN 'missing'
              WHEN lat IS NULL OR lon IS NULL THEN 'not_numeric'
              WHEN lat = 0 AND lon = 0 THEN 'zero'
              WHEN lat NOT BETWEEN 17 AND 72 OR lon NOT BETWEEN -180 AND -64 THEN 'out_of_range' END AS problem
  FROM t)
SELECT * FROM p WHERE problem IS NOT NULL
