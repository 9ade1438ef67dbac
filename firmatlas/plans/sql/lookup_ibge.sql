SELECT cod_municipio AS ibge, count(*) AS points, siafi, municipio_nome, map_uf
FROM address_points LEFT JOIN municipalities m ON m.ibge = cod_municipio
GROUP BY ALL
