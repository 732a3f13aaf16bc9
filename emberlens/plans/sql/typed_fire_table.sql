-- One typed row per record.
WITH rec AS (SELECT DISTINCT objectid, fire_year, discovery_date, discovery_doy, discovery_time, stat_cause_code,
                    stat_cause_descr, cont_date, cont_doy, cont_time, fire_size, fire_size_class, latitude, longitude,
                    owner_code, state, county, nwcg_reporting_unit_id, fire_name
             FROM fire_reports),
num AS (
  SELECT *,
    CASE WHEN regexp_full_match(trim(fire_year), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(trunc(CAST(trim(fire_year) AS DOUBLE)) AS INTEGER) END AS i_year,
    CASE WHEN regexp_full_match(trim(discovery_doy), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(trunc(CAST(trim(discovery_doy) AS DOUBLE)) AS INTEGER) END AS i_ddoy,
    CASE WHEN regexp_full_match(trim(cont_doy), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(trunc(CAST(trim(cont_doy) AS DOUBLE)) AS INTEGER) END AS i_cdoy,
    CASE WHEN regexp_full_match(trim(stat_cause_code), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(trunc(CAST(trim(stat_cause_code) AS DOUBLE)) AS INTEGER) END AS i_cause,
    CASE WHEN regexp_full_match(trim(owner_code), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(trunc(CAST(trim(owner_code) AS DOUBLE)) AS INTEGER) END AS i_owner,
    CASE WHEN regexp_full_match(trim(county), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(trunc(CAST(trim(county) AS DOUBLE)) AS INTEGER) END AS i_county,
    CASE WHEN regexp_full_match(trim(discovery_date), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN DATE '1970-01-01' + CAST(floor(CAST(trim(discovery_date) AS DOUBLE) - 2440587.5) AS INTEGER) END AS d_disc,
    CASE WHEN regexp_full_match(trim(cont_date), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN DATE '1970-01-01' + CAST(floor(CAST(trim(cont_date) AS DOUBLE) - 2440587.5) AS INTEGER) END AS d_cont,
    trim(discovery_time) AS t_disc, trim(cont_time) AS t_cont
  FROM rec)
SELECT objectid,
  i_year AS fire_year,
  d_disc AS discovery_date,
  i_ddoy AS discovery_doy,
  CASE WHEN regexp_full_match(t_disc, '[0-9]{3,4}') AND CAST(substr(t_disc, 1, length(t_disc) - 2) AS INTEGER) <= 23
        AND CAST(right(t_disc, 2) AS INTEGER) <= 59
       THEN CAST(substr(t_disc, 1, length(t_disc) - 2) AS INTEGER) * 60 + CAST(right(t_disc, 2) AS INTEGER) END AS discovery_minute,
  i_cause AS stat_cause_code,
  nullif(trim(stat_cause_descr), '') AS stat_cause_descr,
  d_cont AS cont_date,
  i_cdoy AS cont_doy,
  CASE WHEN regexp_full_match(t_cont, '[0-9]{3,4}') AND CAST(substr(t_cont, 1, length(t_cont) - 2) AS INTEGER) <= 23
        AND CAST(right(t_cont, 2) AS INTEGER) <= 59
       THEN CAST(substr(t_cont, 1, length(t_cont) - 2) AS INTEGER) * 60 + CAST(right(t_cont, 2) AS INTEGER) END AS cont_minute,
  CASE WHEN regexp_full_match(trim(fire_size), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(trim(fire_size) AS DOUBLE) END AS fire_size,
  nullif(trim(fire_size_class), '') AS fire_size_class,
  CASE WHEN regexp_full_match(trim(latitude), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(trim(latitude) AS DOUBLE) END AS latitude,
  CASE WHEN regexp_full_match(trim(longitude), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(trim(longitude) AS DOUBLE) END AS longitude,
  i_owner AS owner_code,
  nullif(trim(state), '') AS state,
  i_county AS county_code,
  CASE WHEN i_county IS NULL THEN nullif(trim(county), '') END AS county_name,
  CAST(d_cont - d_disc + 1 AS INTEGER) AS duration_days,
  nullif(trim(nwcg_reporting_unit_id), '') AS nwcg_reporting_unit_id,
  nullif(trim(fire_name), '') AS fire_name
FROM num
