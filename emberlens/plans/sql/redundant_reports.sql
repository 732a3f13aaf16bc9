-- Records found on the same day within a mile of each other, grouped through all their links.
WITH RECURSIVE rec AS (SELECT DISTINCT objectid, discovery_date, latitude, longitude, source_system, fire_size FROM fire_reports),
p AS (SELECT objectid,
             CASE WHEN regexp_full_match(trim(discovery_date), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(trim(discovery_date) AS DOUBLE) END AS day,
             CASE WHEN regexp_full_match(trim(latitude), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(trim(latitude) AS DOUBLE) END AS lat,
             CASE WHEN regexp_full_match(trim(longitude), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(trim(longitude) AS DOUBLE) END AS lon
      FROM rec),
q AS (SELECT * FROM p WHERE day IS NOT NULL AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180 AND NOT (lat = 0 AND lon = 0)),
links AS (SELECT a.objectid AS a, b.objectid AS b
          FROM q a JOIN q b ON a.day = b.day AND a.objectid <> b.objectid
          WHERE 2 * 3958.8 * asin(sqrt(least(1, sin(radians(b.lat - a.lat) / 2) ^ 2
                + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ^ 2))) <= 1),
reach AS (SELECT a AS objectid, b AS other FROM links UNION SELECT r.objectid, l.b FROM reach r JOIN links l ON r.other = l.a),
g AS (SELECT objectid, min(other) AS group_id FROM reach GROUP BY objectid)
SELECT g.group_id, g.objectid, count(*) OVER (PARTITION BY g.group_id) AS reports, r.source_system, r.fire_size
FROM g JOIN rec r ON r.objectid = g.objectid
