-- Objectids delivered more than once, with whether all copies are identical.
WITH c AS (SELECT objectid, count(*) AS copies FROM fire_reports GROUP BY objectid HAVING count(*) > 1),
v AS (SELECT objectid, count(*) AS variants FROM (SELECT DISTINCT * FROM fire_reports WHERE objectid IN (SELECT objectid FROM c)) GROUP BY objectid)
SELECT c.objectid, c.copies, v.variants = 1 AS identical FROM c JOIN v USING (objectid)
