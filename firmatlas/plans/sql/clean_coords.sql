SELECT uf, cod_municipio, postcode AS cep, house_number, latitude, longitude FROM usable_points
