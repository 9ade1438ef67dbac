SELECT snapshot_month, cnpj, uf, municipio, cep, numero, stage, latitude, longitude FROM geocoded
