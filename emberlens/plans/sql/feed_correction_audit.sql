-- Columns in which each archived fire's latest valid line differs from its archive row.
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
latest AS (SELECT * FROM valid QUALIFY row_number() OVER (PARTITION BY objectid ORDER BY arrived_ts DESC, feed_seq DESC) = 1),
counts AS (SELECT objectid, count(*) AS lines FROM valid GROUP BY objectid),
arch AS (SELECT DISTINCT * FROM fire_reports)
SELECT o.objectid, n.feed_seq, c.lines,
       list_filter([CASE WHEN coalesce(CAST(o.objectid AS VARCHAR), '') <> coalesce(CAST(n.objectid AS VARCHAR), '') THEN 'objectid' END,
       CASE WHEN coalesce(CAST(o.fod_id AS VARCHAR), '') <> coalesce(CAST(n.fod_id AS VARCHAR), '') THEN 'fod_id' END,
       CASE WHEN coalesce(CAST(o.fpa_id AS VARCHAR), '') <> coalesce(CAST(n.fpa_id AS VARCHAR), '') THEN 'fpa_id' END,
       CASE WHEN coalesce(CAST(o.source_system_type AS VARCHAR), '') <> coalesce(CAST(n.source_system_type AS VARCHAR), '') THEN 'source_system_type' END,
       CASE WHEN coalesce(CAST(o.source_system AS VARCHAR), '') <> coalesce(CAST(n.source_system AS VARCHAR), '') THEN 'source_system' END,
       CASE WHEN coalesce(CAST(o.nwcg_reporting_agency AS VARCHAR), '') <> coalesce(CAST(n.nwcg_reporting_agency AS VARCHAR), '') THEN 'nwcg_reporting_agency' END,
       CASE WHEN coalesce(CAST(o.nwcg_reporting_unit_id AS VARCHAR), '') <> coalesce(CAST(n.nwcg_reporting_unit_id AS VARCHAR), '') THEN 'nwcg_reporting_unit_id' END,
       CASE WHEN coalesce(CAST(o.nwcg_reporting_unit_name AS VARCHAR), '') <> coalesce(CAST(n.nwcg_reporting_unit_name AS VARCHAR), '') THEN 'nwcg_reporting_unit_name' END,
       CASE WHEN coalesce(CAST(o.source_reporting_unit AS VARCHAR), '') <> coalesce(CAST(n.source_reporting_unit AS VARCHAR), '') THEN 'source_reporting_unit' END,
       CASE WHEN coalesce(CAST(o.source_reporting_unit_name AS VARCHAR), '') <> coalesce(CAST(n.source_reporting_unit_name AS VARCHAR), '') THEN 'source_reporting_unit_name' END,
       CASE WHEN coalesce(CAST(o.local_fire_report_id AS VARCHAR), '') <> coalesce(CAST(n.local_fire_report_id AS VARCHAR), '') THEN 'local_fire_report_id' END,
       CASE WHEN coalesce(CAST(o.local_incident_id AS VARCHAR), '') <> coalesce(CAST(n.local_incident_id AS VARCHAR), '') THEN 'local_incident_id' END,
       CASE WHEN coalesce(CAST(o.fire_code AS VARCHAR), '') <> coalesce(CAST(n.fire_code AS VARCHAR), '') THEN 'fire_code' END,
       CASE WHEN coalesce(CAST(o.fire_name AS VARCHAR), '') <> coalesce(CAST(n.fire_name AS VARCHAR), '') THEN 'fire_name' END,
       CASE WHEN coalesce(CAST(o.ics_209_incident_number AS VARCHAR), '') <> coalesce(CAST(n.ics_209_incident_number AS VARCHAR), '') THEN 'ics_209_incident_number' END,
       CASE WHEN coalesce(CAST(o.ics_209_name AS VARCHAR), '') <> coalesce(CAST(n.ics_209_name AS VARCHAR), '') THEN 'ics_209_name' END,
       CASE WHEN coalesce(CAST(o.mtbs_id AS VARCHAR), '') <> coalesce(CAST(n.mtbs_id AS VARCHAR), '') THEN 'mtbs_id' END,
       CASE WHEN coalesce(CAST(o.mtbs_fire_name AS VARCHAR), '') <> coalesce(CAST(n.mtbs_fire_name AS VARCHAR), '') THEN 'mtbs_fire_name' END,
       CASE WHEN coalesce(CAST(o.complex_name AS VARCHAR), '') <> coalesce(CAST(n.complex_name AS VARCHAR), '') THEN 'complex_name' END,
       CASE WHEN coalesce(CAST(o.fire_year AS VARCHAR), '') <> coalesce(CAST(n.fire_year AS VARCHAR), '') THEN 'fire_year' END,
       CASE WHEN coalesce(CAST(o.discovery_date AS VARCHAR), '') <> coalesce(CAST(n.discovery_date AS VARCHAR), '') THEN 'discovery_date' END,
       CASE WHEN coalesce(CAST(o.discovery_doy AS VARCHAR), '') <> coalesce(CAST(n.discovery_doy AS VARCHAR), '') THEN 'discovery_doy' END,
       CASE WHEN coalesce(CAST(o.discovery_time AS VARCHAR), '') <> coalesce(CAST(n.discovery_time AS VARCHAR), '') THEN 'discovery_time' END,
       CASE WHEN coalesce(CAST(o.stat_cause_code AS VARCHAR), '') <> coalesce(CAST(n.stat_cause_code AS VARCHAR), '') THEN 'stat_cause_code' END,
       CASE WHEN coalesce(CAST(o.stat_cause_descr AS VARCHAR), '') <> coalesce(CAST(n.stat_cause_descr AS VARCHAR), '') THEN 'stat_cause_descr' END,
       CASE WHEN coalesce(CAST(o.cont_date AS VARCHAR), '') <> coalesce(CAST(n.cont_date AS VARCHAR), '') THEN 'cont_date' END,
       CASE WHEN coalesce(CAST(o.cont_doy AS VARCHAR), '') <> coalesce(CAST(n.cont_doy AS VARCHAR), '') THEN 'cont_doy' END,
       CASE WHEN coalesce(CAST(o.cont_time AS VARCHAR), '') <> coalesce(CAST(n.cont_time AS VARCHAR), '') THEN 'cont_time' END,
       CASE WHEN coalesce(CAST(o.fire_size AS VARCHAR), '') <> coalesce(CAST(n.fire_size AS VARCHAR), '') THEN 'fire_size' END,
       CASE WHEN coalesce(CAST(o.fire_size_class AS VARCHAR), '') <> coalesce(CAST(n.fire_size_class AS VARCHAR), '') THEN 'fire_size_class' END,
       CASE WHEN coalesce(CAST(o.latitude AS VARCHAR), '') <> coalesce(CAST(n.latitude AS VARCHAR), '') THEN 'latitude' END,
       CASE WHEN coalesce(CAST(o.longitude AS VARCHAR), '') <> coalesce(CAST(n.longitude AS VARCHAR), '') THEN 'longitude' END,
       CASE WHEN coalesce(CAST(o.owner_code AS VARCHAR), '') <> coalesce(CAST(n.owner_code AS VARCHAR), '') THEN 'owner_code' END,
       CASE WHEN coalesce(CAST(o.owner_descr AS VARCHAR), '') <> coalesce(CAST(n.owner_descr AS VARCHAR), '') THEN 'owner_descr' END,
       CASE WHEN coalesce(CAST(o.state AS VARCHAR), '') <> coalesce(CAST(n.state AS VARCHAR), '') THEN 'state' END,
       CASE WHEN coalesce(CAST(o.county AS VARCHAR), '') <> coalesce(CAST(n.county AS VARCHAR), '') THEN 'county' END,
       CASE WHEN coalesce(CAST(o.fips_code AS VARCHAR), '') <> coalesce(CAST(n.fips_code AS VARCHAR), '') THEN 'fips_code' END,
       CASE WHEN coalesce(CAST(o.fips_name AS VARCHAR), '') <> coalesce(CAST(n.fips_name AS VARCHAR), '') THEN 'fips_name' END], lambda x: x IS NOT NULL) AS changed_columns,
       o.fire_size AS old_fire_size, n.fire_size AS new_fire_size, o.cont_date AS old_cont_date, n.cont_date AS new_cont_date
FROM arch o JOIN latest n ON n.objectid = o.objectid JOIN counts c ON c.objectid = o.objectid
