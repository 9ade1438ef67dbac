SELECT href, kind, string_split(href, '/')[-2] AS snapshot_month, entry_name AS archive_name, size_bytes
FROM (SELECT *, unnest(['ESTABELE', 'EMPRE']) AS kind FROM file_listing)
WHERE NOT is_dir AND ends_with(lower(entry_name), '.zip') AND contains(upper(entry_name), kind)
  AND snapshot_month SIMILAR TO '[0-9]{4}-[0-9]{2}'
