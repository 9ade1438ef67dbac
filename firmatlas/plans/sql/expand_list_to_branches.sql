SELECT root, cnpj, matriz_filial, coalesce(cnpj IN (SELECT cnpj FROM listed), false) AS is_listed,
       uf, municipio, stage, latitude, longitude
FROM geocoded WHERE is_latest AND root IN (SELECT root FROM listed)
