SELECT cnpj,
       CASE WHEN p.stage IS NOT NULL THEN p.stage
            WHEN a.query_text IS NOT NULL THEN 'address'
            WHEN n.query_text IS NOT NULL THEN 'name'
            ELSE 'none' END AS stage,
       coalesce(p.latitude, a.latitude, n.latitude) AS latitude,
       coalesce(p.longitude, a.longitude, n.longitude) AS longitude
FROM current_branches
LEFT JOIN (SELECT * FROM placed_addresses WHERE stage = 'exact') p USING (siafi, postcode, number_digits)
LEFT JOIN answers a ON a.query_text = address_text
LEFT JOIN answers n ON n.query_text = name_text
