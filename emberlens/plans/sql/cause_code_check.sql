-- Records whose cause code is unknown or whose description disagrees with the code list.
WITH rec AS (SELECT DISTINCT objectid, stat_cause_code, stat_cause_descr FROM fire_reports),
t AS (SELECT *, CASE WHEN regexp_full_match(trim(stat_cause_code), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(trunc(CAST(trim(stat_cause_code) AS DOUBLE)) AS INTEGER) END AS code FROM rec),
j AS (SELECT t.*, c.cause_descr AS expected_descr FROM t LEFT JOIN cause_codes c ON t.code = c.cause_code),
p AS (
  SELECT objectid, stat_cause_code, stat_cause_descr, expected_descr,
         CASE WHEN code IS NULL OR expected_descr IS NULL THEN 'unknown_code'
              WHEN stat_cause_descr IS NULL OR lower(trim(stat_cause_descr)) <> lower(expected_descr) THEN 'descr_mismatch'
              WHEN stat_cause_descr <> expected_descr THEN 'descr_format' END AS problem
  FROM j)
SELECT * FROM p WHERE problem IS NOT NULL
