-- Fires and acres per year over the full span, change on the year before and least-squares slope.
WITH rec AS (SELECT DISTINCT objectid, fire_year, fire_size FROM fire_reports),
t AS (
  SELECT CASE WHEN regexp_full_match(trim(fire_year), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(trunc(CAST(trim(fire_year) AS DOUBLE)) AS INTEGER) END AS year,
         CASE WHEN regexp_full_match(trim(fire_size), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(trim(fire_size) AS DECIMAL(38,10)) END AS size
  FROM rec),
c AS (SELECT year, count(*) AS fires, coalesce(CAST(sum(size) AS DOUBLE), 0.0) AS acres FROM t WHERE year IS NOT NULL GROUP BY year),
span AS (SELECT CAST(range AS INTEGER) AS year FROM range((SELECT min(year) FROM c), (SELECT max(year) FROM c) + 1)),
d AS (SELECT s.year, coalesce(c.fires, 0) AS fires, coalesce(c.acres, 0.0) AS acres FROM span s LEFT JOIN c USING (year)),
sl AS (SELECT CASE WHEN count(*) * sum(CAST(year AS HUGEINT) * year) - sum(year) * sum(year) <> 0
                   THEN CAST(count(*) * sum(CAST(year AS HUGEINT) * fires) - sum(year) * sum(fires) AS DOUBLE)
                        / CAST(count(*) * sum(CAST(year AS HUGEINT) * year) - sum(year) * sum(year) AS DOUBLE) END AS slope
       FROM d)
SELECT CAST(year AS INTEGER) AS year, CAST(fires AS BIGINT) AS fires,
       CAST(fires - lag(fires) OVER (ORDER BY year) AS BIGINT) AS change, acres, slope
FROM d, sl
