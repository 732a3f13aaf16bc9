-- The five busiest reporting units per geographic area, ties at the cut kept.
WITH rec AS (SELECT DISTINCT objectid, nwcg_reporting_unit_id FROM fire_reports),
g AS (SELECT u.geographic_area, u.unit_id, u.unit_name, count(*) AS fires
      FROM rec r JOIN reporting_units u ON r.nwcg_reporting_unit_id = u.unit_id
      GROUP BY u.geographic_area, u.unit_id, u.unit_name),
k AS (SELECT *, CAST(rank() OVER (PARTITION BY geographic_area ORDER BY fires DESC) AS INTEGER) AS rank FROM g)
SELECT geographic_area, unit_id, unit_name, fires, rank FROM k WHERE rank <= 5
