-- Records and acres per unit, per geographic area ('unknown' when unmatched) and in total.
WITH rec AS (SELECT DISTINCT objectid, nwcg_reporting_unit_id, fire_size FROM fire_reports),
j AS (SELECT coalesce(u.geographic_area, 'unknown') AS geographic_area, r.nwcg_reporting_unit_id AS unit_id,
             CASE WHEN regexp_full_match(trim(r.fire_size), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(trim(r.fire_size) AS DECIMAL(38,10)) END AS size
      FROM rec r LEFT JOIN reporting_units u ON r.nwcg_reporting_unit_id = u.unit_id)
SELECT 'unit' AS level, geographic_area, unit_id, count(*) AS fires, coalesce(CAST(sum(size) AS DOUBLE), 0.0) AS acres FROM j GROUP BY geographic_area, unit_id
UNION ALL
SELECT 'area', geographic_area, NULL, count(*), coalesce(CAST(sum(size) AS DOUBLE), 0.0) FROM j GROUP BY geographic_area
UNION ALL
SELECT 'total', NULL, NULL, count(*), coalesce(CAST(sum(size) AS DOUBLE), 0.0) FROM j
