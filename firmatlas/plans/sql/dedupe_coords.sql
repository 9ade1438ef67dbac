SELECT ibge, postcode AS cep, house_number, latitude, longitude
FROM usable_points JOIN served_requests ON uf = point_uf AND cod_municipio = ibge
QUALIFY row_number() OVER (PARTITION BY ibge, postcode, house_number ORDER BY latitude, longitude) = 1
