-- Distinct objectids per integer fire year, null year kept.
SELECT CASE WHEN regexp_full_match(trim(fire_year), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(trunc(CAST(trim(fire_year) AS DOUBLE)) AS INTEGER) END AS fire_year,
       count(DISTINCT objectid) AS fires
FROM fire_reports GROUP BY 1
