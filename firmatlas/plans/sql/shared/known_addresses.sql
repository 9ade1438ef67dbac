-- The smallest position of each municipality, postcode and house number.
SELECT cod_municipio, postcode AS cep, house_number, number_value, latitude, longitude,
       count(*) OVER (PARTITION BY cod_municipio, postcode, house_number) AS point_count,
       abs(latitude) <= 90 AND abs(longitude) <= 180 AS in_range
FROM usable_points
WHERE cod_municipio IS NOT NULL AND postcode IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY cod_municipio, postcode, house_number ORDER BY latitude, longitude) = 1
