SELECT snapshot_month, cnpj, postcode AS cep, number_digits AS numero, address_text, name_text
FROM branches WHERE is_active
