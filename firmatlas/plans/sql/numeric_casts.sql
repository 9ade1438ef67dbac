SELECT num_endereco, latitude, longitude,
       TRY_CAST(regexp_replace(num_endereco, '[^0-9]', '', 'g') AS DOUBLE) AS number_value,
       CASE WHEN latitude SIMILAR TO '[+-]?[0-9]+(\.[0-9]+)?' THEN latitude::DOUBLE END AS latitude_value,
       CASE WHEN longitude SIMILAR TO '[+-]?[0-9]+(\.[0-9]+)?' THEN longitude::DOUBLE END AS longitude_value,
       cod_municipio::BIGINT AS municipality_code
FROM address_points
