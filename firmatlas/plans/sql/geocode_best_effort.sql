SELECT g.cnpj, g.uf, g.municipio, g.cep, g.numero,
       CASE WHEN i.siafi IS NOT NULL THEN 'interpolated'
            WHEN s.known IS NOT NULL THEN 'street'
            WHEN g.stage <> 'none' THEN g.stage
            WHEN p.siafi IS NOT NULL THEN 'postcode'
            WHEN m.siafi IS NOT NULL THEN 'municipality'
            ELSE 'none' END AS stage,
       coalesce(i.latitude, s.latitude, g.latitude, p.latitude, m.latitude) AS latitude,
       coalesce(i.longitude, s.longitude, g.longitude, p.longitude, m.longitude) AS longitude
FROM fully_geocoded g
LEFT JOIN (SELECT * FROM interpolated_addresses WHERE low_number < high_number) i
       ON i.siafi = g.siafi AND i.postcode = g.cep AND i.number_digits = if(g.stage = 'nearest', g.numero, NULL)
LEFT JOIN street_matches s ON s.siafi = g.siafi AND s.numero = g.numero
                          AND s.street = if(g.stage IN ('exact', 'nearest'), NULL, g.street)
LEFT JOIN area_centres p ON p.siafi = g.siafi AND p.cep = g.cep
LEFT JOIN (SELECT * FROM area_centres WHERE cep IS NULL) m ON m.siafi = g.siafi
