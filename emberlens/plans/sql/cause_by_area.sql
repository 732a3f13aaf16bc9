-- Records and acres per cause code within each geographic area, with the cause's share of the area's acres.
WITH rec AS (SELECT DISTINCT objectid, nwcg_reporting_unit_id, stat_cause_code, fire_size FROM fire_reports),
j AS (SELECT u.geographic_area,
             CASE WHEN regexp_full_match(trim(r.stat_cause_code), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(trunc(CAST(trim(r.stat_cause_code) AS DOUBLE)) AS INTEGER) END AS cause_code,
             CASE WHEN regexp_full_match(trim(r.fire_size), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(trim(r.fire_size) AS DECIMAL(38,10)) END AS size
      FROM rec r LEFT JOIN reporting_units u ON r.nwcg_reporting_unit_id = u.unit_id),
g AS (SELECT geographic_area, cause_code, count(*) AS fires, coalesce(CAST(sum(size) AS DOUBLE), 0.0) AS acres FROM j GROUP BY 1, 2)
SELECT geographic_area, cause_code, fires, acres, acres / sum(acres) OVER (PARTITION BY geographic_area) AS acre_share,
       CAST(rank() OVER (PARTITION BY geographic_area ORDER BY acres DESC) AS INTEGER) AS rank
FROM g
