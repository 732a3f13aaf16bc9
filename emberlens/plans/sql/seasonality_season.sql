-- Records and acres per meteorological season of discovery.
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
c AS (
  SELECT CASE WHEN month(day) IN (12, 1, 2) THEN 'winter' WHEN month(day) IN (3, 4, 5) THEN 'spring'
              WHEN month(day) IN (6, 7, 8) THEN 'summer' ELSE 'autumn' END AS season,
         count(*) AS fires,
         CAST(sum(CASE WHEN regexp_full_match(trim(fire_size), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(trim(fire_size) AS DECIMAL(38,10)) END) AS DOUBLE) AS acres
  FROM dated GROUP BY 1),
s AS (SELECT * FROM (VALUES ('winter'), ('spring'), ('summer'), ('autumn')) AS v(season))
SELECT s.season, CAST(coalesce(c.fires, 0) AS BIGINT) AS fires,
       coalesce(c.fires, 0) / sum(coalesce(c.fires, 0)) OVER () AS share,
       coalesce(c.acres, 0.0) AS acres
FROM s LEFT JOIN c USING (season)
