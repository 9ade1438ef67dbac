-- The rows that are active in the latest month.
SELECT * FROM branches WHERE is_active AND is_latest
