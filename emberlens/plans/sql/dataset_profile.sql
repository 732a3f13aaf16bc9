-- Per-column profile of the raw archive.
WITH cells AS (
  SELECT col, value
  FROM (SELECT COLUMNS(*)::VARCHAR FROM fire_reports) UNPIVOT INCLUDE NULLS (value FOR col IN (COLUMNS(*)))
),
p AS (
  SELECT col, value,
         value IS NULL OR trim(value) = '' AS is_blank,
         CASE WHEN regexp_full_match(trim(value), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(trim(value) AS DOUBLE) END AS v,
         CASE WHEN regexp_full_match(trim(value), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(trim(value) AS DECIMAL(38,10)) END AS dv
  FROM cells)
SELECT col,
       count(*) AS rows,
       CAST(count(*) FILTER (WHERE is_blank) AS BIGINT) AS blanks,
       CAST(count(DISTINCT value) FILTER (WHERE NOT is_blank) AS BIGINT) AS distinct_values,
       count(v) AS numeric,
       min(v) AS min_value,
       max(v) AS max_value,
       CAST(sum(dv) AS DOUBLE) AS sum_value
FROM p GROUP BY col
