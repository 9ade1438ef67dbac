-- The rows of the code table whose registry code is an integer.
SELECT TRY_CAST(siafi AS BIGINT) AS siafi, ibge, municipio_nome, uf
FROM municipality_map WHERE siafi SIMILAR TO '[0-9]+'
