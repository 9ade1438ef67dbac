WITH providers AS (
    SELECT DISTINCT division, latitude, longitude FROM geocoded
    WHERE is_latest AND abs(latitude) <= 90 AND abs(longitude) <= 180
), distances AS (
    SELECT k.cod_municipio, k.division,
           min(2 * 6371000 * asin(least(1, sqrt(
               pow(sin(radians(p.latitude - k.latitude) / 2), 2)
               + cos(radians(k.latitude)) * cos(radians(p.latitude))
               * pow(sin(radians(p.longitude - k.longitude) / 2), 2))))) FILTER (p.division IS NOT NULL) AS distance_m
    FROM (SELECT *, unnest(['47', '85', '86']) AS division FROM known_addresses WHERE in_range) k
    LEFT JOIN providers p ON p.division = k.division
    GROUP BY k.cod_municipio, k.cep, k.house_number, k.division
)
SELECT cod_municipio, division, count(*) AS addresses, count(*) FILTER (distance_m <= 1000) AS within_1km,
       list(distance_m ORDER BY distance_m)[(count(*) + 1) // 2] AS median_distance_m,
       list(distance_m ORDER BY distance_m)[(9 * count(*) + 9) // 10] AS p90_distance_m
FROM distances GROUP BY cod_municipio, division
