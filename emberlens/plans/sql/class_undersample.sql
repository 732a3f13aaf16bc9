-- At most 150000 records per cause code: those with the smallest keyed hash, ties by objectid.
WITH rec AS (SELECT DISTINCT objectid, stat_cause_code FROM fire_reports),
t AS (SELECT objectid, CASE WHEN regexp_full_match(trim(stat_cause_code), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(trunc(CAST(trim(stat_cause_code) AS DOUBLE)) AS INTEGER) END AS code,
             CAST(('0x' || substr(md5('2018:' || CAST(objectid AS VARCHAR)), 1, 8)) AS BIGINT) AS h FROM rec),
k AS (SELECT *, row_number() OVER (PARTITION BY code ORDER BY h, objectid) AS rn FROM t WHERE code IS NOT NULL)
SELECT objectid, code AS stat_cause_code FROM k WHERE rn <= 150000
