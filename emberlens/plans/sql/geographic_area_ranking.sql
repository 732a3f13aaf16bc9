-- Geographic areas ranked by records via the reporting unit; unmatched records under a null area.
WITH rec AS (SELECT DISTINCT objectid, nwcg_reporting_unit_id, fire_size FROM fire_reports),
j AS (SELECT u.geographic_area,
             CASE WHEN regexp_full_match(trim(r.fire_size), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(trim(r.fire_size) AS DECIMAL(38,10)) END AS size
      FROM rec r LEFT JOIN reporting_units u ON r.nwcg_reporting_unit_id = u.unit_id),
g AS (SELECT geographic_area, count(*) AS fires, coalesce(CAST(sum(size) AS DOUBLE), 0.0) AS acres FROM j GROUP BY geographic_area)
SELECT geographic_area, fires, acres, fires / sum(fires) OVER () AS share, CAST(rank() OVER (ORDER BY fires DESC) AS INTEGER) AS rank FROM g
