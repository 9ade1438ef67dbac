-- The distance from each known address to the closest other house number of its postcode.
SELECT a.cod_municipio, a.cep, a.house_number, abs(a.number_value - b.number_value) AS number_gap,
       2 * 6371000 * asin(least(1, sqrt(
           pow(sin(radians(b.latitude - a.latitude) / 2), 2)
           + cos(radians(a.latitude)) * cos(radians(b.latitude))
           * pow(sin(radians(b.longitude - a.longitude) / 2), 2)))) AS error_m
FROM known_addresses a JOIN known_addresses b USING (cod_municipio, cep)
WHERE a.in_range AND b.in_range AND a.number_value <> b.number_value
QUALIFY row_number() OVER (PARTITION BY a.cod_municipio, a.cep, a.house_number
                           ORDER BY number_gap, b.number_value DESC, b.latitude, b.longitude) = 1
