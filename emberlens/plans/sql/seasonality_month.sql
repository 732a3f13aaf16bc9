-- Records per calendar month of discovery, all twelve months present.
WITH rec AS (SELECT DISTINCT objectid, fire_year, discovery_doy, fire_size, stat_cause_code FROM fire_reports),
t AS (
  SELECT *,
    CASE WHEN regexp_full_match(trim(fire_year), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(trunc(CAST(trim(fire_year) AS DOUBLE)) AS INTEGER) END AS y,
    CASE WHEN regexp_full_match(trim(discovery_doy), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(trunc(CAST(trim(discovery_doy) AS DOUBLE)) AS INTEGER) END AS d
  FROM rec),
dated AS (
  SELECT *, make_date(y, 1, 1) + (d - 1) AS day
  FROM t
  WHERE y BETWEEN 1 AND 9998 AND d >= 1
    AND d <= CASE WHEN (y % 4 = 0 AND y % 100 <> 0) OR y % 400 = 0 THEN 366 ELSE 365 END),
c AS (SELECT month(day) AS month, count(*) AS fires FROM dated GROUP BY 1),
m AS (SELECT CAST(range AS INTEGER) AS month FROM range(1, 13))
SELECT m.month, CAST(coalesce(c.fires, 0) AS BIGINT) AS fires,
       coalesce(c.fires, 0) / sum(coalesce(c.fires, 0)) OVER () AS share
FROM m LEFT JOIN c USING (month)
