-- Twenty equal-width bins of fire size over records, empty bins included.
WITH rec AS (SELECT DISTINCT objectid, fire_size FROM fire_reports),
v AS (SELECT CASE WHEN regexp_full_match(trim(fire_size), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(trim(fire_size) AS DOUBLE) END AS v FROM rec),
vv AS (SELECT v FROM v WHERE v IS NOT NULL),
b AS (SELECT min(v) AS lo_all, max(v) AS hi_all, (max(v) - min(v)) / 20 AS w FROM vv),
c AS (SELECT CAST(least(20, CASE WHEN w > 0 THEN floor((v - lo_all) / w) + 1 ELSE 1 END) AS INTEGER) AS bin, count(*) AS fires FROM vv, b GROUP BY 1),
frame AS (SELECT CAST(range AS INTEGER) AS bin, lo_all + (range - 1) * w AS lo, lo_all + range * w AS hi FROM b, range(1, 21))
SELECT f.bin, f.lo, f.hi, CAST(coalesce(c.fires, 0) AS BIGINT) AS fires FROM frame f LEFT JOIN c USING (bin)
