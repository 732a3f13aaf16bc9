-- Fires per days since the last rain, against the mean of the same station and calendar month.
WITH rec AS (SELECT DISTINCT objectid, discovery_date, latitude, longitude FROM fire_reports),
p AS (SELECT objectid,
             CASE WHEN regexp_full_match(trim(discovery_date), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
                  THEN DATE '1970-01-01' + CAST(floor(TRY_CAST(trim(discovery_date) AS DOUBLE) - 2440587.5) AS INTEGER) END AS day,
             CASE WHEN regexp_full_match(trim(latitude), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(trim(latitude) AS DOUBLE) END AS lat,
             CASE WHEN regexp_full_match(trim(longitude), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(trim(longitude) AS DOUBLE) END AS lon
      FROM rec),
near AS (SELECT p.objectid, w.obs_id, sqrt((w.latitude - p.lat) ^ 2 + (w.longitude - p.lon) ^ 2) AS distance_deg,
                w.temp_c, w.humidity_pct, w.wind_kmh, w.rain_mm
         FROM p JOIN weather_daily w ON w.obs_date = p.day WHERE p.lat IS NOT NULL AND p.lon IS NOT NULL
         QUALIFY row_number() OVER (PARTITION BY p.objectid ORDER BY distance_deg, w.obs_id DESC) = 1),
latest AS (SELECT * FROM weather_daily QUALIFY row_number() OVER (PARTITION BY station_id, obs_date ORDER BY obs_id DESC) = 1),
spell AS (SELECT station_id, obs_date, month(obs_date) AS month,
                 obs_date - max(obs_date) FILTER (WHERE rain_mm > 0 AND NOT isnan(rain_mm)) OVER (PARTITION BY station_id ORDER BY obs_date) AS dry_days
          FROM latest),
burning AS (SELECT w.station_id, w.obs_date, count(DISTINCT n.objectid) AS burning FROM near n JOIN weather_daily w USING (obs_id) GROUP BY ALL),
d AS (SELECT s.*, coalesce(burning, 0) AS burning FROM spell s LEFT JOIN burning b USING (station_id, obs_date) WHERE dry_days IS NOT NULL),
e AS (SELECT *, avg(burning) OVER (PARTITION BY station_id, month) AS expected FROM d)
SELECT CAST(dry_days AS INTEGER) AS dry_days, count(*) AS station_days, CAST(sum(burning) AS BIGINT) AS fires, sum(expected) AS expected_fires,
       CASE WHEN sum(expected) > 0 THEN sum(burning) / sum(expected) END AS relative_rate
FROM e GROUP BY dry_days
