-- State and county regions ranked by records; all-digit counties lose leading zeros.
WITH rec AS (SELECT DISTINCT objectid, state, county, fire_size FROM fire_reports),
k AS (
  SELECT state,
         CASE WHEN regexp_full_match(nullif(trim(county), ''), '[0-9]+') THEN regexp_replace(trim(county), '^0+([0-9])', '\1')
              ELSE nullif(trim(county), '') END AS county_key,
         CASE WHEN regexp_full_match(trim(fire_size), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(trim(fire_size) AS DECIMAL(38,10)) END AS size
  FROM rec),
g AS (SELECT state, county_key, count(*) AS fires, coalesce(CAST(sum(size) AS DOUBLE), 0.0) AS acres FROM k GROUP BY state, county_key)
SELECT state, county_key, fires, fires / sum(fires) OVER () AS share, acres,
       CAST(rank() OVER (ORDER BY fires DESC) AS INTEGER) AS rank
FROM g
