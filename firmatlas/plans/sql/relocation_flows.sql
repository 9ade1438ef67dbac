WITH located AS (
    SELECT *, abs(latitude) <= 90 AND abs(longitude) <= 180 AS in_range
    FROM address_records LEFT JOIN placed_addresses USING (siafi, postcode, number_digits)
), moved AS (
    SELECT b.snapshot_month, a.padded_municipio AS from_municipio, b.padded_municipio AS to_municipio,
           a.in_range AND b.in_range AS is_located,
           2 * 6371000 * asin(least(1, sqrt(
               pow(sin(radians(b.latitude - a.latitude) / 2), 2)
               + cos(radians(a.latitude)) * cos(radians(b.latitude))
               * pow(sin(radians(b.longitude - a.longitude) / 2), 2)))) AS distance_m
    FROM located b
    JOIN calendar c USING (snapshot_month)
    JOIN located a ON a.cnpj = b.cnpj AND a.snapshot_month = c.month_before AND a.padded_municipio <> b.padded_municipio
)
SELECT snapshot_month, from_municipio, to_municipio, count(*) AS moves, count(*) FILTER (is_located) AS located_moves,
       avg(distance_m) FILTER (is_located) AS mean_distance_m
FROM moved GROUP BY ALL
