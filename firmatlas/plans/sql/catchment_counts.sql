-- 200 metres are less than 0.002 degrees of latitude.
WITH places AS (
    SELECT cnpj, latitude, longitude FROM sites
    UNION ALL
    SELECT NULL, latitude, longitude FROM known_addresses WHERE in_range
)
SELECT a.cnpj, a.latitude, a.longitude,
       count(*) FILTER (b.cnpj <> a.cnpj) AS nearby_sites, count(*) FILTER (b.cnpj IS NULL) AS nearby_addresses
FROM (SELECT * FROM sites WHERE cnpj IN (SELECT cnpj FROM listed)) a
JOIN places b ON b.latitude BETWEEN a.latitude - 0.002 AND a.latitude + 0.002
WHERE
    2 * 6371000 * asin(least(1, sqrt(
        pow(sin(radians(b.latitude - a.latitude) / 2), 2)
        + cos(radians(a.latitude)) * cos(radians(b.latitude))
        * pow(sin(radians(b.longitude - a.longitude) / 2), 2)))) <= 200
GROUP BY ALL
