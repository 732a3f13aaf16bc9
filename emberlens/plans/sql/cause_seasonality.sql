-- Monthly profile of each cause present, empty months as 0.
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
cc AS (SELECT *, CASE WHEN regexp_full_match(trim(stat_cause_code), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(trunc(CAST(trim(stat_cause_code) AS DOUBLE)) AS INTEGER) END AS cause_code FROM dated),
c AS (SELECT cause_code, CAST(month(day) AS INTEGER) AS month, count(*) AS fires FROM cc WHERE cause_code IS NOT NULL GROUP BY 1, 2),
tot AS (SELECT cause_code, sum(fires) AS total FROM c GROUP BY 1),
frame AS (SELECT cause_code, total, CAST(range AS INTEGER) AS month FROM tot, range(1, 13))
SELECT f.cause_code, f.month, CAST(coalesce(c.fires, 0) AS BIGINT) AS fires, coalesce(c.fires, 0) / f.total AS share
FROM frame f LEFT JOIN c USING (cause_code, month)
