-- Versions of each record: the archive's row, then every valid line that differs from the report before it.
WITH
f AS (
  SELECT *,
         regexp_full_match(line, '(?:"(?:[^"]|"")*"|[^",]*)(?:,(?:"(?:[^"]|"")*"|[^",]*))*') AS parses,
         regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^",]*)', 1) AS raw_fields
  FROM report_feed),
g AS (
  SELECT *,
         CASE WHEN parses THEN list_transform(raw_fields, lambda x: CASE WHEN x = '' THEN NULL
                                                               WHEN starts_with(x, '"') THEN replace(substr(x, 2, length(x) - 2), '""', '"')
                                                               ELSE x END) END AS fields
  FROM f),
parsed AS (
  SELECT *,
         CASE WHEN fields IS NULL THEN 'bad'
              WHEN coalesce(fields[1] = 'OBJECTID', false) THEN 'header'
              WHEN len(fields) <> 38 THEN 'bad'
              WHEN NOT (coalesce(regexp_full_match(fields[1], '[0-9]+'), false) AND coalesce(regexp_full_match(fields[2], '[0-9]+'), false))
                   OR TRY_CAST(fields[1] AS BIGINT) IS NULL OR TRY_CAST(fields[2] AS BIGINT) IS NULL THEN 'bad'
              ELSE 'valid' END AS status,
         CASE WHEN fields IS NULL THEN 'quoting'
              WHEN coalesce(fields[1] = 'OBJECTID', false) THEN NULL
              WHEN len(fields) <> 38 THEN 'field_count'
              WHEN NOT (coalesce(regexp_full_match(fields[1], '[0-9]+'), false) AND coalesce(regexp_full_match(fields[2], '[0-9]+'), false))
                   OR TRY_CAST(fields[1] AS BIGINT) IS NULL OR TRY_CAST(fields[2] AS BIGINT) IS NULL THEN 'bad_id' END AS reason
  FROM g)
, valid AS (SELECT feed_seq, arrived_ts, batch_id, CAST(fields[1] AS BIGINT) AS objectid, CAST(fields[2] AS BIGINT) AS fod_id, fields[3] AS fpa_id, fields[4] AS source_system_type, fields[5] AS source_system, fields[6] AS nwcg_reporting_agency, fields[7] AS nwcg_reporting_unit_id, fields[8] AS nwcg_reporting_unit_name, fields[9] AS source_reporting_unit, fields[10] AS source_reporting_unit_name, fields[11] AS local_fire_report_id, fields[12] AS local_incident_id, fields[13] AS fire_code, fields[14] AS fire_name, fields[15] AS ics_209_incident_number, fields[16] AS ics_209_name, fields[17] AS mtbs_id, fields[18] AS mtbs_fire_name, fields[19] AS complex_name, fields[20] AS fire_year, fields[21] AS discovery_date, fields[22] AS discovery_doy, fields[23] AS discovery_time, fields[24] AS stat_cause_code, fields[25] AS stat_cause_descr, fields[26] AS cont_date, fields[27] AS cont_doy, fields[28] AS cont_time, fields[29] AS fire_size, fields[30] AS fire_size_class, fields[31] AS latitude, fields[32] AS longitude, fields[33] AS owner_code, fields[34] AS owner_descr, fields[35] AS state, fields[36] AS county, fields[37] AS fips_code, fields[38] AS fips_name FROM parsed WHERE status = 'valid'),
reports AS (
  SELECT DISTINCT objectid, fod_id, fpa_id, source_system_type, source_system, nwcg_reporting_agency, nwcg_reporting_unit_id, nwcg_reporting_unit_name, source_reporting_unit, source_reporting_unit_name, local_fire_report_id, local_incident_id, fire_code, fire_name, ics_209_incident_number, ics_209_name, mtbs_id, mtbs_fire_name, complex_name, fire_year, discovery_date, discovery_doy, discovery_time, stat_cause_code, stat_cause_descr, cont_date, cont_doy, cont_time, fire_size, fire_size_class, latitude, longitude, owner_code, owner_descr, state, county, fips_code, fips_name, CAST(NULL AS BIGINT) AS feed_seq, CAST(NULL AS TIMESTAMP) AS valid_from FROM fire_reports
  UNION ALL SELECT objectid, fod_id, fpa_id, source_system_type, source_system, nwcg_reporting_agency, nwcg_reporting_unit_id, nwcg_reporting_unit_name, source_reporting_unit, source_reporting_unit_name, local_fire_report_id, local_incident_id, fire_code, fire_name, ics_209_incident_number, ics_209_name, mtbs_id, mtbs_fire_name, complex_name, fire_year, discovery_date, discovery_doy, discovery_time, stat_cause_code, stat_cause_descr, cont_date, cont_doy, cont_time, fire_size, fire_size_class, latitude, longitude, owner_code, owner_descr, state, county, fips_code, fips_name, feed_seq, arrived_ts FROM valid),
c AS (SELECT *, concat_ws(chr(1), coalesce(CAST(objectid AS VARCHAR), ''), coalesce(CAST(fod_id AS VARCHAR), ''), coalesce(CAST(fpa_id AS VARCHAR), ''), coalesce(CAST(source_system_type AS VARCHAR), ''), coalesce(CAST(source_system AS VARCHAR), ''), coalesce(CAST(nwcg_reporting_agency AS VARCHAR), ''), coalesce(CAST(nwcg_reporting_unit_id AS VARCHAR), ''), coalesce(CAST(nwcg_reporting_unit_name AS VARCHAR), ''), coalesce(CAST(source_reporting_unit AS VARCHAR), ''), coalesce(CAST(source_reporting_unit_name AS VARCHAR), ''), coalesce(CAST(local_fire_report_id AS VARCHAR), ''), coalesce(CAST(local_incident_id AS VARCHAR), ''), coalesce(CAST(fire_code AS VARCHAR), ''), coalesce(CAST(fire_name AS VARCHAR), ''), coalesce(CAST(ics_209_incident_number AS VARCHAR), ''), coalesce(CAST(ics_209_name AS VARCHAR), ''), coalesce(CAST(mtbs_id AS VARCHAR), ''), coalesce(CAST(mtbs_fire_name AS VARCHAR), ''), coalesce(CAST(complex_name AS VARCHAR), ''), coalesce(CAST(fire_year AS VARCHAR), ''), coalesce(CAST(discovery_date AS VARCHAR), ''), coalesce(CAST(discovery_doy AS VARCHAR), ''), coalesce(CAST(discovery_time AS VARCHAR), ''), coalesce(CAST(stat_cause_code AS VARCHAR), ''), coalesce(CAST(stat_cause_descr AS VARCHAR), ''), coalesce(CAST(cont_date AS VARCHAR), ''), coalesce(CAST(cont_doy AS VARCHAR), ''), coalesce(CAST(cont_time AS VARCHAR), ''), coalesce(CAST(fire_size AS VARCHAR), ''), coalesce(CAST(fire_size_class AS VARCHAR), ''), coalesce(CAST(latitude AS VARCHAR), ''), coalesce(CAST(longitude AS VARCHAR), ''), coalesce(CAST(owner_code AS VARCHAR), ''), coalesce(CAST(owner_descr AS VARCHAR), ''), coalesce(CAST(state AS VARCHAR), ''), coalesce(CAST(county AS VARCHAR), ''), coalesce(CAST(fips_code AS VARCHAR), ''), coalesce(CAST(fips_name AS VARCHAR), '')) AS content FROM reports),
changed AS (SELECT * FROM c QUALIFY content IS DISTINCT FROM lag(content) OVER (PARTITION BY objectid ORDER BY valid_from NULLS FIRST, feed_seq NULLS FIRST))
SELECT objectid, fod_id, fpa_id, source_system_type, source_system, nwcg_reporting_agency, nwcg_reporting_unit_id, nwcg_reporting_unit_name, source_reporting_unit, source_reporting_unit_name, local_fire_report_id, local_incident_id, fire_code, fire_name, ics_209_incident_number, ics_209_name, mtbs_id, mtbs_fire_name, complex_name, fire_year, discovery_date, discovery_doy, discovery_time, stat_cause_code, stat_cause_descr, cont_date, cont_doy, cont_time, fire_size, fire_size_class, latitude, longitude, owner_code, owner_descr, state, county, fips_code, fips_name,
       CAST(row_number() OVER w AS INTEGER) AS version, feed_seq, valid_from, lead(valid_from) OVER w AS valid_to
FROM changed WINDOW w AS (PARTITION BY objectid ORDER BY valid_from NULLS FIRST, feed_seq NULLS FIRST)
