-- Per occupied one-degree cell: records, distinct years with a fire, first and last year.
WITH rec AS (SELECT DISTINCT objectid, latitude, longitude, fire_year FROM fire_reports),
t AS (SELECT CAST(floor(CASE WHEN regexp_full_match(trim(latitude), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(trim(latitude) AS DOUBLE) END / 1.0) AS INTEGER) AS lat_cell,
             CAST(floor(CASE WHEN regexp_full_match(trim(longitude), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(trim(longitude) AS DOUBLE) END / 1.0) AS INTEGER) AS lon_cell,
             CASE WHEN regexp_full_match(trim(fire_year), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(trunc(CAST(trim(fire_year) AS DOUBLE)) AS INTEGER) END AS year
      FROM rec)
SELECT lat_cell, lon_cell, count(*) AS fires, count(DISTINCT year) AS years_with_fires, min(year) AS first_year, max(year) AS last_year
FROM t WHERE lat_cell IS NOT NULL AND lon_cell IS NOT NULL AND year IS NOT NULL GROUP BY 1, 2
