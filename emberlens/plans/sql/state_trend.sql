-- Per state: yearly records over the archive's year span (empty years as 0) and their least-squares slope.
WITH rec AS (SELECT DISTINCT objectid, state, fire_year FROM fire_reports),
t AS (SELECT state, CASE WHEN regexp_full_match(trim(fire_year), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(trunc(CAST(trim(fire_year) AS DOUBLE)) AS INTEGER) END AS year FROM rec),
y AS (SELECT * FROM t WHERE year IS NOT NULL),
span AS (SELECT CAST(range AS BIGINT) AS year FROM range((SELECT min(year) FROM y), (SELECT max(year) FROM y) + 1)),
states AS (SELECT DISTINCT state FROM y),
c AS (SELECT state, year, count(*) AS fires FROM y GROUP BY state, year),
d AS (SELECT s.state, p.year, coalesce(c.fires, 0) AS fires FROM states s CROSS JOIN span p LEFT JOIN c ON c.state IS NOT DISTINCT FROM s.state AND c.year = p.year)
SELECT state, CAST(count(*) AS INTEGER) AS years, CAST(sum(fires) AS BIGINT) AS fires, sum(fires) / count(*) AS mean_fires,
       CASE WHEN count(*) * sum(year * year) - sum(year) * sum(year) <> 0
            THEN CAST(count(*) * sum(year * fires) - sum(year) * sum(fires) AS DOUBLE) / CAST(count(*) * sum(year * year) - sum(year) * sum(year) AS DOUBLE) END AS slope
FROM d GROUP BY state
