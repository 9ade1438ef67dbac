-- 200 metres are less than 0.002 degrees of latitude.
WITH closest AS (
    SELECT a.query_text, k.cod_municipio, k.cep, k.house_number,
           2 * 6371000 * asin(least(1, sqrt(
               pow(sin(radians(k.latitude - a.latitude) / 2), 2)
               + cos(radians(a.latitude)) * cos(radians(k.latitude))
               * pow(sin(radians(k.longitude - a.longitude) / 2), 2)))) AS distance_m
    FROM answers a JOIN known_addresses k ON k.latitude BETWEEN a.latitude - 0.002 AND a.latitude + 0.002
    WHERE k.in_range AND abs(a.latitude) <= 90 AND abs(a.longitude) <= 180 AND distance_m <= 200
    QUALIFY row_number() OVER (PARTITION BY a.query_text
                               ORDER BY distance_m, k.cod_municipio, k.cep, k.house_number) = 1
)
SELECT query_text, latitude, longitude, cod_municipio, cep, house_number, distance_m
FROM answers LEFT JOIN closest USING (query_text)
