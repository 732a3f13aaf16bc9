-- Minute of containment per hour of discovery: smallest minute that a share of the fires doesn't exceed.
WITH rec AS (SELECT DISTINCT objectid, trim(discovery_time) AS a, trim(cont_time) AS b FROM fire_reports),
t AS (SELECT CAST(left(lpad(a, 4, '0'), 2) AS INTEGER) AS h, CAST(right(a, 2) AS INTEGER) AS hm,
             CAST(left(lpad(b, 4, '0'), 2) AS INTEGER) AS ch, CAST(right(b, 2) AS INTEGER) AS m
      FROM rec WHERE regexp_full_match(a, '[0-9]{3,4}') AND regexp_full_match(b, '[0-9]{3,4}')),
v AS (SELECT h AS discovery_hour, ch * 60 + m AS minute FROM t WHERE h < 24 AND hm < 60 AND ch < 24 AND m < 60)
SELECT discovery_hour, count(*) AS fires, min(minute) AS min_minute, quantile_disc(minute, 0.25) AS p25,
       quantile_disc(minute, 0.5) AS p50, quantile_disc(minute, 0.75) AS p75, max(minute) AS max_minute
FROM v GROUP BY discovery_hour
