-- Brute force: for each 2015 record, the five nearest earlier records and their majority cause.
WITH rec AS (SELECT DISTINCT objectid, latitude, longitude, stat_cause_code, fire_year FROM fire_reports),
u AS (SELECT objectid, CAST(CASE WHEN regexp_full_match(trim(latitude), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(trim(latitude) AS FLOAT) END AS DOUBLE) AS x, CAST(CASE WHEN regexp_full_match(trim(longitude), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(trim(longitude) AS FLOAT) END AS DOUBLE) AS y,
             CASE WHEN regexp_full_match(trim(stat_cause_code), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(trunc(CAST(trim(stat_cause_code) AS DOUBLE)) AS INTEGER) END AS cause, CASE WHEN regexp_full_match(trim(fire_year), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(trunc(CAST(trim(fire_year) AS DOUBLE)) AS INTEGER) END AS year FROM rec),
ok AS (SELECT * FROM u WHERE x IS NOT NULL AND y IS NOT NULL AND cause IS NOT NULL),
pairs AS (
  SELECT q.objectid AS q, q.cause AS q_cause, n.objectid AS n, n.cause AS n_cause,
         (q.x - n.x) * (q.x - n.x) + (q.y - n.y) * (q.y - n.y) AS d2
  FROM ok q JOIN ok n ON q.year = 2015 AND n.year < 2015),
top AS (SELECT * FROM pairs QUALIFY row_number() OVER (PARTITION BY q ORDER BY d2, n) <= 5),
votes AS (SELECT q, q_cause, n_cause, count(*) AS v FROM top GROUP BY q, q_cause, n_cause),
best AS (SELECT q, q_cause, n_cause FROM votes QUALIFY row_number() OVER (PARTITION BY q ORDER BY v DESC, n_cause) = 1)
SELECT q AS objectid, q_cause AS stat_cause_code, n_cause AS predicted_cause, n_cause = q_cause AS correct FROM best
