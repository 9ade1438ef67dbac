WITH matched AS (
    SELECT siafi, postcode, number_digits, min([latitude, longitude]) AS found, count(*) AS points
    FROM number_candidates WHERE is_exact GROUP BY ALL
)
SELECT snapshot_month, cnpj, postcode AS cep, number_digits AS numero, found[1] AS latitude, found[2] AS longitude,
       coalesce(points, 0) AS matching_points
FROM branches LEFT JOIN matched USING (siafi, postcode, number_digits) WHERE is_active
