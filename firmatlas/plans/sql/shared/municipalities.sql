-- The smallest map row of each IBGE code, with the label of its output.
SELECT ibge, siafi, municipio_nome, uf AS map_uf,
       'ESTAB_' || replace(replace(municipio_nome, ' ', '_'), '/', '-') || '_' || ibge AS label
FROM map_rows
QUALIFY row_number() OVER (PARTITION BY ibge ORDER BY siafi, municipio_nome, uf) = 1
