-- Pairwise Pearson correlation of location, cause, year and duration on the cause model's rows.
WITH kept AS (
  SELECT row_number() OVER () AS rid, * FROM fire_reports
  WHERE coalesce(trim(fire_year), '') <> '' AND coalesce(trim(discovery_doy), '') <> '' AND coalesce(trim(cont_doy), '') <> ''
    AND coalesce(trim(stat_cause_code), '') <> '' AND coalesce(trim(fire_size_class), '') <> ''
    AND coalesce(trim(latitude), '') <> '' AND coalesce(trim(longitude), '') <> ''),
t AS (
  SELECT rid,
    CASE WHEN regexp_full_match(trim(latitude), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(trim(latitude) AS FLOAT) END AS latitude,
    CASE WHEN regexp_full_match(trim(longitude), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(trim(longitude) AS FLOAT) END AS longitude,
    CASE WHEN regexp_full_match(trim(stat_cause_code), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(trunc(CAST(trim(stat_cause_code) AS DOUBLE)) AS INTEGER) END AS stat_cause_code,
    CASE WHEN regexp_full_match(trim(fire_year), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(trunc(CAST(trim(fire_year) AS DOUBLE)) AS INTEGER) END AS fire_year,
    TRY_CAST(CAST(CASE WHEN regexp_full_match(trim(cont_doy), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(trunc(CAST(trim(cont_doy) AS DOUBLE)) AS INTEGER) END AS BIGINT)
      - CASE WHEN regexp_full_match(trim(discovery_doy), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(trunc(CAST(trim(discovery_doy) AS DOUBLE)) AS INTEGER) END + 1 AS INTEGER) AS duration
  FROM kept),
t2 AS (
  SELECT rid, 'latitude' AS name, CAST(latitude AS DOUBLE) AS v FROM t
  UNION ALL SELECT rid, 'longitude', CAST(longitude AS DOUBLE) FROM t
  UNION ALL SELECT rid, 'stat_cause_code', CAST(stat_cause_code AS DOUBLE) FROM t
  UNION ALL SELECT rid, 'fire_year', CAST(fire_year AS DOUBLE) FROM t
  UNION ALL SELECT rid, 'duration', CAST(duration AS DOUBLE) FROM t),
u AS (
  SELECT a.name AS col_a, b.name AS col_b, a.v AS va, b.v AS vb
  FROM t2 a JOIN t2 b ON a.rid = b.rid),
s AS (
  SELECT col_a, col_b, regr_count(va, vb) AS n, regr_sxx(va, vb) AS sbb, regr_syy(va, vb) AS saa, regr_sxy(va, vb) AS sab
  FROM u GROUP BY col_a, col_b)
SELECT col_a, col_b, CAST(n AS BIGINT) AS n,
       CAST(CASE WHEN n >= 2 AND saa > 0 AND sbb > 0 THEN
                 CASE WHEN col_a = col_b THEN 1.0 ELSE round(greatest(-1.0, least(1.0, sab / sqrt(saa * sbb))), 12) END END AS DOUBLE) AS r
FROM s
