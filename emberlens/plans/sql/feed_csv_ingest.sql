-- Valid delivered lines parsed into the archive's columns.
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
, valid AS (SELECT feed_seq, arrived_ts, batch_id, CAST(fields[1] AS BIGINT) AS objectid, CAST(fields[2] AS BIGINT) AS fod_id, fields[3] AS fpa_id, fields[4] AS source_system_type, fields[5] AS source_system, fields[6] AS nwcg_reporting_agency, fields[7] AS nwcg_reporting_unit_id, fields[8] AS nwcg_reporting_unit_name, fields[9] AS source_reporting_unit, fields[10] AS source_reporting_unit_name, fields[11] AS local_fire_report_id, fields[12] AS local_incident_id, fields[13] AS fire_code, fields[14] AS fire_name, fields[15] AS ics_209_incident_number, fields[16] AS ics_209_name, fields[17] AS mtbs_id, fields[18] AS mtbs_fire_name, fields[19] AS complex_name, fields[20] AS fire_year, fields[21] AS discovery_date, fields[22] AS discovery_doy, fields[23] AS discovery_time, fields[24] AS stat_cause_code, fields[25] AS stat_cause_descr, fields[26] AS cont_date, fields[27] AS cont_doy, fields[28] AS cont_time, fields[29] AS fire_size, fields[30] AS fire_size_class, fields[31] AS latitude, fields[32] AS longitude, fields[33] AS owner_code, fields[34] AS owner_descr, fields[35] AS state, fields[36] AS county, fields[37] AS fips_code, fields[38] AS fips_name FROM parsed WHERE status = 'valid')
SELECT * FROM valid
