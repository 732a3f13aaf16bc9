-- Rows per cause description, numbered from 0 by count descending, ties by text with null last.
SELECT CAST(row_number() OVER (ORDER BY cnt DESC, stat_cause_descr ASC NULLS LAST) - 1 AS INTEGER) AS position,
       stat_cause_descr,
       cnt AS count
FROM (SELECT stat_cause_descr, count(*) AS cnt FROM fire_reports GROUP BY stat_cause_descr) AS c
