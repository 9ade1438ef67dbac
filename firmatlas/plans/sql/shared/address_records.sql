-- The smallest cleaned address among the active rows of each tax ID and month.
SELECT cnpj, snapshot_month, padded_municipio, siafi, postcode, number_digits
FROM branches WHERE is_active AND cnpj IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY cnpj, snapshot_month ORDER BY padded_municipio, postcode, number_digits) = 1
