-- County number of every record: its own, its FIPS code's, or the nearest numbered fire's in the state.
WITH rec AS (SELECT DISTINCT objectid, state, county, fips_code, latitude, longitude FROM fire_reports),
n AS (SELECT objectid, state,
             TRY_CAST(trunc(CASE WHEN regexp_full_match(trim(county), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(trim(county) AS DOUBLE) END) AS INTEGER) AS own,
             TRY_CAST(trunc(CASE WHEN regexp_full_match(trim(fips_code), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(trim(fips_code) AS DOUBLE) END) AS INTEGER) AS fips,
             CASE WHEN regexp_full_match(trim(latitude), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(trim(latitude) AS DOUBLE) END AS lat,
             CASE WHEN regexp_full_match(trim(longitude), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(trim(longitude) AS DOUBLE) END AS lon
      FROM rec),
p AS (SELECT *, coalesce(own, fips) AS code, coalesce(lat BETWEEN 17 AND 72 AND lon BETWEEN -180 AND -64, false) AS placed FROM n),
near AS (SELECT q.objectid, d.objectid AS donor_id, d.code, round(sqrt((q.lat - d.lat) ^ 2 + (q.lon - d.lon) ^ 2), 6) AS distance_deg
         FROM p q JOIN p d ON d.state = q.state AND q.code IS NULL AND d.code IS NOT NULL AND q.placed AND d.placed
         QUALIFY row_number() OVER (PARTITION BY q.objectid ORDER BY distance_deg, donor_id) = 1)
SELECT p.objectid, coalesce(p.code, near.code) AS county_code,
       CASE WHEN own IS NOT NULL THEN 'county' WHEN fips IS NOT NULL THEN 'fips' WHEN donor_id IS NOT NULL THEN 'nearest' ELSE 'none' END AS source,
       donor_id, distance_deg
FROM p LEFT JOIN near USING (objectid)
