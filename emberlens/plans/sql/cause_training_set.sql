-- Labelled rows of the cause model: label = frequency rank of the cause code, one-hot size class then location.
WITH kept AS (
  SELECT * FROM fire_reports
  WHERE coalesce(trim(fire_year), '') <> '' AND coalesce(trim(discovery_doy), '') <> '' AND coalesce(trim(cont_doy), '') <> '' AND coalesce(trim(stat_cause_code), '') <> '' AND coalesce(trim(fire_size_class), '') <> ''
    AND coalesce(trim(latitude), '') <> '' AND coalesce(trim(longitude), '') <> ''),
t AS (
  SELECT CASE WHEN regexp_full_match(trim(fire_year), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(trunc(CAST(trim(fire_year) AS DOUBLE)) AS INTEGER) END AS fire_year, discovery_doy, cont_doy, CASE WHEN regexp_full_match(trim(stat_cause_code), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(trunc(CAST(trim(stat_cause_code) AS DOUBLE)) AS INTEGER) END AS stat_cause_code, fire_size_class,
         CASE WHEN regexp_full_match(trim(latitude), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(trim(latitude) AS FLOAT) END AS latitude, CASE WHEN regexp_full_match(trim(longitude), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(trim(longitude) AS FLOAT) END AS longitude,
         TRY_CAST(CAST(CASE WHEN regexp_full_match(trim(cont_doy), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(trunc(CAST(trim(cont_doy) AS DOUBLE)) AS INTEGER) END AS BIGINT) - CASE WHEN regexp_full_match(trim(discovery_doy), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(trunc(CAST(trim(discovery_doy) AS DOUBLE)) AS INTEGER) END + 1 AS INTEGER) AS duration
  FROM kept),
r AS (SELECT * FROM t WHERE fire_year IS NOT NULL AND stat_cause_code IS NOT NULL AND latitude IS NOT NULL
        AND longitude IS NOT NULL AND duration IS NOT NULL),
sc AS (SELECT fire_size_class, row_number() OVER (ORDER BY count(*) DESC, fire_size_class) - 1 AS idx FROM r GROUP BY 1),
ns AS (SELECT count(*) AS n FROM sc),
cc AS (SELECT CAST(stat_cause_code AS VARCHAR) AS s, row_number() OVER (ORDER BY count(*) DESC, CAST(stat_cause_code AS VARCHAR)) - 1 AS idx
       FROM r GROUP BY 1)
SELECT CAST(cc.idx AS DOUBLE) AS label,
       list_concat([CASE WHEN x = sc.idx THEN 1.0 ELSE 0.0 END FOR x IN range(ns.n - 1)],
                   [CAST(r.latitude AS DOUBLE), CAST(r.longitude AS DOUBLE)]) AS features,
       r.fire_year, r.discovery_doy, r.cont_doy, r.stat_cause_code, r.fire_size_class, r.latitude, r.longitude, r.duration
FROM r JOIN sc USING (fire_size_class) JOIN cc ON cc.s = CAST(r.stat_cause_code AS VARCHAR) CROSS JOIN ns
