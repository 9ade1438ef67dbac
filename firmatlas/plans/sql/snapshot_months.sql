SELECT entry_name AS snapshot_month, entry_name = max(entry_name) OVER () AS is_latest
FROM file_listing WHERE is_dir AND entry_name SIMILAR TO '[0-9]{4}-[0-9]{2}'
GROUP BY entry_name
