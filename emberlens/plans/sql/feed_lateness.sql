-- Days from discovery to first arrival of each distinct valid line, per discovery year.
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
, firsts AS (SELECT line, min(arrived_ts) AS arrived_ts, any_value(fields) AS fields FROM parsed WHERE status = 'valid' GROUP BY line),
t AS (SELECT CASE WHEN regexp_full_match(trim(fields[20]), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(trunc(CAST(trim(fields[20]) AS DOUBLE)) AS INTEGER) END AS fire_year,
             CAST(arrived_ts AS DATE) - CASE WHEN regexp_full_match(trim(fields[21]), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
                                             THEN DATE '1970-01-01' + CAST(floor(CAST(trim(fields[21]) AS DOUBLE) - 2440587.5) AS INTEGER) END AS lag
      FROM firsts)
SELECT fire_year, count(*) AS lines, CAST(min(lag) AS INTEGER) AS min_lag_days, CAST(max(lag) AS INTEGER) AS max_lag_days,
       count(*) FILTER (WHERE lag > 30) AS late_lines
FROM t GROUP BY fire_year
