WITH matched AS (
    SELECT * FROM number_candidates
    QUALIFY row_number() OVER (PARTITION BY siafi, postcode, number_digits
                               ORDER BY number_gap, matched_number DESC, latitude, longitude) = 1
)
SELECT snapshot_month, cnpj, postcode AS cep, number_digits AS numero, matched_number, number_gap, latitude, longitude
FROM branches LEFT JOIN matched USING (siafi, postcode, number_digits) WHERE is_active
