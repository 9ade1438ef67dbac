-- The latest month's geocoded rows, with misses filled from the geocoder's answers.
SELECT g.* REPLACE (
           CASE WHEN g.stage <> 'none' THEN g.stage
                WHEN a.query_text IS NOT NULL THEN 'address'
                WHEN n.query_text IS NOT NULL THEN 'name'
                ELSE 'none' END AS stage,
           coalesce(g.latitude, a.latitude, n.latitude) AS latitude,
           coalesce(g.longitude, a.longitude, n.longitude) AS longitude)
FROM geocoded g
LEFT JOIN answers a ON a.query_text = g.address_text
LEFT JOIN answers n ON n.query_text = g.name_text
WHERE g.is_latest
