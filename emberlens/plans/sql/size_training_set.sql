-- Labelled rows of the size model: label = frequency rank of whole-acre size, one-hot state then numbers.
WITH kept AS (
  SELECT * FROM fire_reports
  WHERE coalesce(trim(fire_year), '') <> '' AND coalesce(trim(discovery_date), '') <> '' AND coalesce(trim(discovery_doy), '') <> '' AND coalesce(trim(discovery_time), '') <> '' AND coalesce(trim(stat_cause_code), '') <> ''
    AND coalesce(trim(stat_cause_descr), '') <> '' AND coalesce(trim(cont_date), '') <> '' AND coalesce(trim(cont_doy), '') <> '' AND coalesce(trim(cont_time), '') <> '' AND coalesce(trim(fire_size), '') <> ''
    AND coalesce(trim(latitude), '') <> '' AND coalesce(trim(longitude), '') <> '' AND coalesce(trim(state), '') <> '' AND coalesce(trim(county), '') <> ''),
t AS (
  SELECT CASE WHEN regexp_full_match(trim(stat_cause_code), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(trunc(CAST(trim(stat_cause_code) AS DOUBLE)) AS INTEGER) END AS stat_cause_code, CASE WHEN regexp_full_match(trim(fire_size), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(trunc(CAST(trim(fire_size) AS DOUBLE)) AS INTEGER) END AS fire_size, CASE WHEN regexp_full_match(trim(latitude), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(trim(latitude) AS FLOAT) END AS latitude,
         CASE WHEN regexp_full_match(trim(longitude), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(trim(longitude) AS FLOAT) END AS longitude, state, CASE WHEN regexp_full_match(trim(county), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(trunc(CAST(trim(county) AS DOUBLE)) AS INTEGER) END AS county,
         TRY_CAST(CAST(CASE WHEN regexp_full_match(trim(cont_doy), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(trunc(CAST(trim(cont_doy) AS DOUBLE)) AS INTEGER) END AS BIGINT) - CASE WHEN regexp_full_match(trim(discovery_doy), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(trunc(CAST(trim(discovery_doy) AS DOUBLE)) AS INTEGER) END + 1 AS INTEGER) AS duration
  FROM kept),
r AS (SELECT * FROM t WHERE stat_cause_code IS NOT NULL AND fire_size IS NOT NULL AND latitude IS NOT NULL
        AND longitude IS NOT NULL AND county IS NOT NULL AND duration IS NOT NULL),
st AS (SELECT state, row_number() OVER (ORDER BY count(*) DESC, state) - 1 AS idx FROM r GROUP BY state),
ns AS (SELECT count(*) AS n FROM st),
sz AS (SELECT CAST(fire_size AS VARCHAR) AS s, row_number() OVER (ORDER BY count(*) DESC, CAST(fire_size AS VARCHAR)) - 1 AS idx
       FROM r GROUP BY 1)
SELECT CAST(sz.idx AS DOUBLE) AS label,
       list_concat([CASE WHEN x = st.idx THEN 1.0 ELSE 0.0 END FOR x IN range(ns.n - 1)],
                   [CAST(r.stat_cause_code AS DOUBLE), CAST(r.latitude AS DOUBLE), CAST(r.longitude AS DOUBLE),
                    CAST(r.county AS DOUBLE), CAST(r.duration AS DOUBLE)]) AS features,
       r.stat_cause_code, r.fire_size, r.latitude, r.longitude, r.state, r.county, r.duration
FROM r JOIN st USING (state) JOIN sz ON sz.s = CAST(r.fire_size AS VARCHAR) CROSS JOIN ns
