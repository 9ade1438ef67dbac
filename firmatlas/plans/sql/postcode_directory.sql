SELECT cod_municipio, cep, count(*) AS addresses, min(number_value) AS min_number, max(number_value) AS max_number,
       list_sort(list(latitude))[(count(*) + 1) // 2] AS latitude,
       list_sort(list(longitude))[(count(*) + 1) // 2] AS longitude,
       count(*) OVER (PARTITION BY cep) AS municipalities
FROM known_addresses GROUP BY cod_municipio, cep
