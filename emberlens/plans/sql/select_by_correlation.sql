-- Candidate predictors ranked by absolute Pearson correlation with fire size.
WITH rec AS (SELECT DISTINCT objectid, fire_size, latitude, longitude, stat_cause_code, county, fire_year, discovery_doy, cont_doy FROM fire_reports),
t AS (
  SELECT
    CASE WHEN regexp_full_match(trim(fire_size), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(trim(fire_size) AS DOUBLE) END AS target,
    CASE WHEN regexp_full_match(trim(latitude), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(trim(latitude) AS DOUBLE) END AS latitude,
    CASE WHEN regexp_full_match(trim(longitude), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(trim(longitude) AS DOUBLE) END AS longitude,
    CASE WHEN regexp_full_match(trim(stat_cause_code), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(trunc(CAST(trim(stat_cause_code) AS DOUBLE)) AS INTEGER) END AS stat_cause_code,
    CASE WHEN regexp_full_match(trim(county), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(trunc(CAST(trim(county) AS DOUBLE)) AS INTEGER) END AS county,
    CASE WHEN regexp_full_match(trim(fire_year), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(trunc(CAST(trim(fire_year) AS DOUBLE)) AS INTEGER) END AS fire_year,
    CASE WHEN regexp_full_match(trim(discovery_doy), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(trunc(CAST(trim(discovery_doy) AS DOUBLE)) AS INTEGER) END AS discovery_doy,
    CASE WHEN regexp_full_match(trim(cont_doy), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(trunc(CAST(trim(cont_doy) AS DOUBLE)) AS INTEGER) END AS cont_doy_i
  FROM rec),
u AS (
  SELECT target, 'latitude' AS feature, CAST(latitude AS DOUBLE) AS x FROM t
  UNION ALL SELECT target, 'longitude', CAST(longitude AS DOUBLE) FROM t
  UNION ALL SELECT target, 'stat_cause_code', CAST(stat_cause_code AS DOUBLE) FROM t
  UNION ALL SELECT target, 'county', CAST(county AS DOUBLE) FROM t
  UNION ALL SELECT target, 'fire_year', CAST(fire_year AS DOUBLE) FROM t
  UNION ALL SELECT target, 'discovery_doy', CAST(discovery_doy AS DOUBLE) FROM t
  UNION ALL SELECT target, 'duration', CAST(CAST(cont_doy_i AS BIGINT) - discovery_doy + 1 AS DOUBLE) FROM t),
s AS (
  SELECT feature, regr_count(target, x) AS n, regr_sxx(target, x) AS sxx, regr_syy(target, x) AS syy, regr_sxy(target, x) AS sxy
  FROM u GROUP BY feature),
r AS (
  SELECT feature, CAST(n AS BIGINT) AS n,
         CASE WHEN n >= 2 AND sxx > 0 AND syy > 0 THEN round(greatest(-1.0, least(1.0, sxy / sqrt(sxx * syy))), 12) END AS r
  FROM s)
SELECT feature, n, r,
       CAST(row_number() OVER (ORDER BY abs(r) DESC NULLS LAST, feature) AS INTEGER) AS rank,
       coalesce(abs(r) >= 0.05, false) AS selected
FROM r
