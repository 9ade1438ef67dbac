WITH compared AS (
    SELECT *, [padded_municipio, postcode, number_digits] AS address,
           address IS DISTINCT FROM lag(address) OVER (PARTITION BY cnpj ORDER BY snapshot_month) AS is_changed
    FROM address_records
)
SELECT cnpj, min(snapshot_month) OVER life AS first_month, snapshot_month AS last_month,
       snapshot_month = (SELECT max(snapshot_month) FROM establishments) AS is_current,
       padded_municipio AS municipio, postcode AS cep, number_digits AS numero,
       coalesce(stage, 'none') AS stage, latitude, longitude,
       max(snapshot_month) FILTER (is_changed) OVER life AS geocoded_month
FROM compared LEFT JOIN placed_addresses USING (siafi, postcode, number_digits)
WINDOW life AS (PARTITION BY cnpj)
QUALIFY snapshot_month = max(snapshot_month) OVER life
