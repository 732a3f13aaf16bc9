-- Train or test side of every record from the keyed hash of seed 2018 and objectid.
WITH rec AS (SELECT DISTINCT objectid FROM fire_reports)
SELECT objectid,
       CASE WHEN CAST(('0x' || substr(md5('2018:' || CAST(objectid AS VARCHAR)), 1, 8)) AS BIGINT) / 4294967296.0 < 0.2
            THEN 'test' ELSE 'train' END AS side
FROM rec
