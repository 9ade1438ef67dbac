-- 5,000 metres are less than 0.05 degrees of latitude.
WITH trading AS (
    SELECT * FROM sites JOIN (SELECT cnpj, min(division) AS division FROM current_branches GROUP BY cnpj) USING (cnpj)
), rivals AS (
    SELECT a.cnpj, b.cnpj AS competitor_cnpj, a.division,
           2 * 6371000 * asin(least(1, sqrt(
               pow(sin(radians(b.latitude - a.latitude) / 2), 2)
               + cos(radians(a.latitude)) * cos(radians(b.latitude))
               * pow(sin(radians(b.longitude - a.longitude) / 2), 2)))) AS distance_m
    FROM (SELECT * FROM trading WHERE cnpj IN (SELECT cnpj FROM listed)) a
    JOIN trading b ON b.division = a.division AND b.root <> a.root
                  AND b.latitude BETWEEN a.latitude - 0.05 AND a.latitude + 0.05
)
SELECT cnpj, (row_number() OVER (PARTITION BY cnpj ORDER BY distance_m, competitor_cnpj))::INT AS competitor_rank,
       competitor_cnpj, division, distance_m
FROM rivals WHERE distance_m <= 5000
QUALIFY competitor_rank <= 3
