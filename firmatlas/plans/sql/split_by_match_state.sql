SELECT cnpj, number_value IS NOT NULL AS has_house_number, stage <> 'none' AS has_coordinates
FROM geocoded WHERE is_latest
