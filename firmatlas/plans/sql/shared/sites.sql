-- The smallest in-range position of each tax ID in the latest month.
SELECT cnpj, left(cnpj, 8) AS root, latitude, longitude, stage = 'exact' AS is_exact
FROM geocoded WHERE is_latest AND in_range AND cnpj IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY cnpj ORDER BY latitude, longitude, stage) = 1
