WITH placed AS (
    SELECT * FROM usable_points WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
), centres AS (
    SELECT cod_municipio, postcode, count(*) AS group_points,
           list_sort(list(latitude))[(count(*) + 1) // 2] AS latitude,
           list_sort(list(longitude))[(count(*) + 1) // 2] AS longitude
    FROM placed GROUP BY cod_municipio, postcode
)
SELECT cod_municipio, postcode AS cep, house_number, p.latitude, p.longitude,
       2 * 6371000 * asin(least(1, sqrt(
           pow(sin(radians(c.latitude - p.latitude) / 2), 2)
           + cos(radians(p.latitude)) * cos(radians(c.latitude))
           * pow(sin(radians(c.longitude - p.longitude) / 2), 2)))) AS distance_m,
       group_points
FROM placed p JOIN centres c USING (cod_municipio, postcode)
WHERE distance_m > 25000
