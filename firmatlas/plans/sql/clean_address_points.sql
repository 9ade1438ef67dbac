SELECT cod_municipio, cep, house_number, latitude, longitude, point_count FROM known_addresses
