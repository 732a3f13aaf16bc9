-- Distinct new and corrected objectids per state of the valid delivered line.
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
, v AS (SELECT DISTINCT CAST(fields[1] AS BIGINT) AS objectid, fields[35] AS state FROM parsed WHERE status = 'valid'),
a AS (SELECT DISTINCT objectid FROM fire_reports)
SELECT v.state, count(*) FILTER (WHERE a.objectid IS NULL) AS new_fires, count(*) FILTER (WHERE a.objectid IS NOT NULL) AS corrections
FROM v LEFT JOIN a USING (objectid) GROUP BY v.state
