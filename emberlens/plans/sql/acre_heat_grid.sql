-- Records and acres per occupied quarter-degree cell.
WITH rec AS (SELECT DISTINCT objectid, latitude, longitude, fire_size FROM fire_reports),
p AS (SELECT CASE WHEN regexp_full_match(trim(latitude), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(trim(latitude) AS DOUBLE) END AS lat,
             CASE WHEN regexp_full_match(trim(longitude), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(trim(longitude) AS DOUBLE) END AS lon,
             CASE WHEN regexp_full_match(trim(fire_size), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(trim(fire_size) AS DECIMAL(38,10)) END AS size
      FROM rec)
SELECT CAST(floor(lat / 0.25) AS INTEGER) AS lat_cell, CAST(floor(lon / 0.25) AS INTEGER) AS lon_cell, count(*) AS fires,
       coalesce(CAST(sum(size) AS DOUBLE), 0.0) AS acres
FROM p WHERE lat IS NOT NULL AND lon IS NOT NULL GROUP BY 1, 2
