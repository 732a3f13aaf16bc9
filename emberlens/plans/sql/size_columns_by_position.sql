-- Complete rows of the size analysis's fourteen columns.
SELECT fire_year, discovery_date, discovery_doy, discovery_time, stat_cause_code, stat_cause_descr, cont_date, cont_doy, cont_time, fire_size, latitude, longitude, state, county
FROM fire_reports
WHERE trim(fire_year) <> '' AND trim(discovery_date) <> '' AND trim(discovery_doy) <> '' AND trim(discovery_time) <> '' AND trim(stat_cause_code) <> ''
  AND trim(stat_cause_descr) <> '' AND trim(cont_date) <> '' AND trim(cont_doy) <> '' AND trim(cont_time) <> '' AND trim(fire_size) <> ''
  AND trim(latitude) <> '' AND trim(longitude) <> '' AND trim(state) <> '' AND trim(county) <> ''
