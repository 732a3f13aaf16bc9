-- Fires burning per state and day, counted over every day of every fire.
WITH rec AS (SELECT DISTINCT objectid, state, discovery_date, cont_date FROM fire_reports),
p AS (SELECT state,
             CASE WHEN regexp_full_match(trim(discovery_date), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
                  THEN DATE '1970-01-01' + CAST(floor(TRY_CAST(trim(discovery_date) AS DOUBLE) - 2440587.5) AS INTEGER) END AS s,
             CASE WHEN regexp_full_match(trim(cont_date), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
                  THEN DATE '1970-01-01' + CAST(floor(TRY_CAST(trim(cont_date) AS DOUBLE) - 2440587.5) AS INTEGER) END AS e
      FROM rec),
d AS (SELECT state, s, e, unnest(range(0, e - s + 1)) AS i FROM p WHERE s <= e)
SELECT state, s + CAST(i AS INTEGER) AS day, count(*) AS burning, count(*) FILTER (WHERE i = 0) AS started, count(*) FILTER (WHERE s + CAST(i AS INTEGER) = e) AS contained
FROM d GROUP BY 1, 2
