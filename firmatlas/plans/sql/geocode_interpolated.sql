SELECT cnpj, cep, numero, low_number, high_number, i.latitude, i.longitude
FROM geocoded JOIN interpolated_addresses i USING (siafi, postcode, number_digits)
WHERE is_latest AND stage = 'nearest'
