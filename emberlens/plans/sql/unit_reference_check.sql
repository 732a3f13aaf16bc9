-- Reporting-unit ids cited by records that the unit register lacks.
WITH rec AS (SELECT DISTINCT objectid, nwcg_reporting_unit_id, state FROM fire_reports)
SELECT nwcg_reporting_unit_id AS unit_id, count(*) AS fires, count(DISTINCT state) AS states
FROM rec r WHERE NOT EXISTS (SELECT 1 FROM reporting_units u WHERE u.unit_id = r.nwcg_reporting_unit_id)
GROUP BY nwcg_reporting_unit_id
