-- Records per occupied one-degree cell.
WITH rec AS (SELECT DISTINCT objectid, latitude, longitude FROM fire_reports),
p AS (SELECT CASE WHEN regexp_full_match(trim(latitude), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(trim(latitude) AS DOUBLE) END AS lat,
             CASE WHEN regexp_full_match(trim(longitude), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(trim(longitude) AS DOUBLE) END AS lon
      FROM rec)
SELECT CAST(floor(lat) AS INTEGER) AS lat_cell, CAST(floor(lon) AS INTEGER) AS lon_cell, count(*) AS fires
FROM p WHERE lat IS NOT NULL AND lon IS NOT NULL GROUP BY 1, 2
