-- The median position of each postcode of a municipality and, with a null postcode, of the whole of it.
SELECT siafi, cep, count(*) AS points_used,
       list_sort(list(latitude))[(count(*) + 1) // 2] AS latitude,
       list_sort(list(longitude))[(count(*) + 1) // 2] AS longitude
FROM known_addresses JOIN code_pairs ON ibge = cod_municipio
GROUP BY GROUPING SETS ((siafi, cep), (siafi))
