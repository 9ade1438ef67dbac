SELECT cnpj, cep, numero, stage, latitude, longitude FROM fully_geocoded
