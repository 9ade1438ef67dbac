WITH expected AS (
    SELECT href, size_bytes FROM file_listing
    WHERE NOT is_dir AND string_split(href, '/')[-2] IN (SELECT snapshot_month FROM registry_archives)
)
SELECT href, size_bytes AS listed_bytes, octet_length(zip_bytes) AS landed_bytes,
       CASE WHEN landed_bytes IS NULL THEN 'missing'
            WHEN listed_bytes IS NULL THEN 'unlisted'
            WHEN listed_bytes <> landed_bytes THEN 'wrong_size'
            ELSE 'complete' END AS status
FROM expected FULL JOIN registry_archives USING (href)
