WITH measured AS (
    SELECT b.*, a.cnpj AS first_cnpj,
           2 * 6371000 * asin(least(1, sqrt(
               pow(sin(radians(b.latitude - a.latitude) / 2), 2)
               + cos(radians(a.latitude)) * cos(radians(b.latitude))
               * pow(sin(radians(b.longitude - a.longitude) / 2), 2)))) AS distance_m
    FROM (SELECT * FROM sites QUALIFY row_number() OVER (PARTITION BY root ORDER BY cnpj) = 1) a
    JOIN sites b ON b.root = a.root
)
SELECT root, count(*) AS sites, min(latitude) AS min_latitude, max(latitude) AS max_latitude,
       min(longitude) AS min_longitude, max(longitude) AS max_longitude, first_cnpj,
       avg(distance_m) FILTER (cnpj <> first_cnpj) AS mean_distance_m, max(distance_m) AS max_distance_m
FROM measured GROUP BY root, first_cnpj HAVING count(*) > 1
