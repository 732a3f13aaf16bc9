-- Records whose day-of-year duration differs from the calendar duration.
WITH rec AS (SELECT DISTINCT objectid, fire_year, discovery_doy, cont_doy, discovery_date, cont_date FROM fire_reports),
t AS (SELECT objectid, fire_year,
             TRY_CAST(CAST(CASE WHEN regexp_full_match(trim(cont_doy), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(trunc(CAST(trim(cont_doy) AS DOUBLE)) AS INTEGER) END AS BIGINT) - CASE WHEN regexp_full_match(trim(discovery_doy), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(trunc(CAST(trim(discovery_doy) AS DOUBLE)) AS INTEGER) END + 1 AS INTEGER) AS doy_duration,
             TRY_CAST(floor(CASE WHEN regexp_full_match(trim(cont_date), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(trim(cont_date) AS DOUBLE) END - CASE WHEN regexp_full_match(trim(discovery_date), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(trim(discovery_date) AS DOUBLE) END + 1.0) AS INTEGER) AS date_duration
      FROM rec)
SELECT * FROM t WHERE doy_duration IS NOT NULL AND date_duration IS NOT NULL AND doy_duration <> date_duration
