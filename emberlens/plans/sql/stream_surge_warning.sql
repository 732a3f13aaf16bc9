-- Weeks with new fires, and whether they beat the same week of all other years in the state.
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
, arrived AS (
  SELECT CAST(fields[1] AS BIGINT) AS objectid, fields[35] AS state, fields[20] AS fire_year, fields[22] AS discovery_doy
  FROM parsed WHERE status = 'valid'
  QUALIFY row_number() OVER (PARTITION BY CAST(fields[1] AS BIGINT) ORDER BY arrived_ts, feed_seq) = 1),
fresh AS (SELECT * FROM arrived WHERE objectid NOT IN (SELECT objectid FROM fire_reports WHERE objectid IS NOT NULL)),
rec AS (SELECT DISTINCT objectid, state, fire_year, discovery_doy FROM fire_reports),
new AS (
  SELECT state, TRY_CAST(trim(fire_year) AS INTEGER) AS year, 1 + (TRY_CAST(trim(discovery_doy) AS INTEGER) - 1) // 7 AS week, count(*) AS new_fires
  FROM fresh
  WHERE state IS NOT NULL AND regexp_full_match(trim(fire_year), '[0-9]+') AND regexp_full_match(trim(discovery_doy), '[0-9]+')
        AND TRY_CAST(trim(fire_year) AS INTEGER) IS NOT NULL AND TRY_CAST(trim(discovery_doy) AS INTEGER) BETWEEN 1 AND 366
  GROUP BY ALL),
past AS (
  SELECT state, TRY_CAST(trim(fire_year) AS INTEGER) AS year, 1 + (TRY_CAST(trim(discovery_doy) AS INTEGER) - 1) // 7 AS week, count(*) AS archived
  FROM rec
  WHERE state IS NOT NULL AND regexp_full_match(trim(fire_year), '[0-9]+') AND regexp_full_match(trim(discovery_doy), '[0-9]+')
        AND TRY_CAST(trim(fire_year) AS INTEGER) IS NOT NULL AND TRY_CAST(trim(discovery_doy) AS INTEGER) BETWEEN 1 AND 366
  GROUP BY ALL),
t AS (SELECT n.*, n.new_fires + coalesce((SELECT sum(archived) FROM past p WHERE p.state = n.state AND p.week = n.week AND p.year = n.year), 0) AS fires,
             coalesce((SELECT max(archived) FROM past p WHERE p.state = n.state AND p.week = n.week AND p.year <> n.year), 0) AS record_fires
      FROM new n)
SELECT state, year, CAST(week AS INTEGER) AS week, new_fires, CAST(fires AS BIGINT) AS fires, record_fires, fires > record_fires AS warning FROM t
