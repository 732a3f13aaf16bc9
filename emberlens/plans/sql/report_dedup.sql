-- The archive with exact repeated rows removed.
SELECT DISTINCT * FROM fire_reports
