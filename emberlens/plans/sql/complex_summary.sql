-- Records grouped under the same complex name.
WITH rec AS (SELECT DISTINCT objectid, complex_name, fire_size, state, discovery_date FROM fire_reports),
t AS (SELECT upper(nullif(trim(complex_name), '')) AS cname, * FROM rec)
SELECT cname AS complex_name, count(*) AS fires, coalesce(CAST(sum(CASE WHEN regexp_full_match(trim(fire_size), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(trim(fire_size) AS DECIMAL(38,10)) END) AS DOUBLE), 0.0) AS acres, count(DISTINCT state) AS states,
       min(CASE WHEN regexp_full_match(trim(discovery_date), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(trim(discovery_date) AS DOUBLE) END) AS first_discovery, max(CASE WHEN regexp_full_match(trim(discovery_date), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(trim(discovery_date) AS DOUBLE) END) AS last_discovery
FROM t WHERE cname IS NOT NULL GROUP BY cname
