-- Records per discovery hour 0-23, plus a null hour for missing or invalid times.
WITH rec AS (SELECT DISTINCT objectid, discovery_time FROM fire_reports),
h AS (
  SELECT CASE WHEN regexp_full_match(trim(discovery_time), '[0-9]{3,4}')
               AND CAST(substr(trim(discovery_time), 1, length(trim(discovery_time)) - 2) AS INTEGER) <= 23
               AND CAST(right(trim(discovery_time), 2) AS INTEGER) <= 59
              THEN CAST(substr(trim(discovery_time), 1, length(trim(discovery_time)) - 2) AS INTEGER) END AS hour
  FROM rec),
c AS (SELECT hour, count(*) AS fires FROM h GROUP BY hour),
frame AS (SELECT CAST(range AS INTEGER) AS hour FROM range(0, 24) UNION ALL SELECT CAST(NULL AS INTEGER))
SELECT f.hour, CAST(coalesce(c.fires, 0) AS BIGINT) AS fires, coalesce(c.fires, 0) / sum(coalesce(c.fires, 0)) OVER () AS share
FROM frame f LEFT JOIN c ON f.hour IS NOT DISTINCT FROM c.hour
