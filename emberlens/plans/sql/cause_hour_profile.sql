-- Records per cause code and discovery hour, with the hour's share of the cause's timed records.
WITH rec AS (SELECT DISTINCT objectid, stat_cause_code, discovery_time FROM fire_reports),
t AS (SELECT CASE WHEN regexp_full_match(trim(stat_cause_code), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(trunc(CAST(trim(stat_cause_code) AS DOUBLE)) AS INTEGER) END AS cause_code,
             CASE WHEN regexp_full_match(trim(discovery_time), '[0-9]{3,4}')
                   AND CAST(substr(trim(discovery_time), 1, length(trim(discovery_time)) - 2) AS INTEGER) <= 23
                   AND CAST(right(trim(discovery_time), 2) AS INTEGER) <= 59
                  THEN CAST(substr(trim(discovery_time), 1, length(trim(discovery_time)) - 2) AS INTEGER) END AS hour
      FROM rec),
g AS (SELECT cause_code, hour, count(*) AS fires FROM t WHERE hour IS NOT NULL GROUP BY 1, 2)
SELECT cause_code, hour, fires, fires / sum(fires) OVER (PARTITION BY cause_code) AS share FROM g
