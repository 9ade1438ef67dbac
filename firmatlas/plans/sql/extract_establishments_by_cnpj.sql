WITH selected AS (
    SELECT *, coalesce(state <> 'EX' AND state IN (SELECT uf FROM address_points), false) AS is_covered
    FROM current_branches WHERE cnpj IN (SELECT cnpj FROM listed)
), members AS (
    SELECT DISTINCT uf, state, ibge FROM selected JOIN code_pairs USING (siafi) WHERE is_covered
), pools AS (
    SELECT p.* REPLACE (m.uf AS uf) FROM usable_points p JOIN members m ON p.uf = m.state AND p.cod_municipio = m.ibge
    UNION ALL
    SELECT p.* REPLACE (g.uf AS uf)
    FROM usable_points p JOIN (SELECT DISTINCT uf, state FROM selected WHERE is_covered) g ON p.uf = g.state
    WHERE g.uf NOT IN (SELECT uf FROM members)
), winners AS (
    SELECT s.uf, s.postcode, s.number_digits, p.latitude, p.longitude,
           if(p.house_number = s.number_digits, 'exact', 'nearest') AS stage
    FROM selected s JOIN pools p USING (uf, postcode)
    WHERE s.number_digits <> ''
    QUALIFY row_number() OVER (
        PARTITION BY s.uf, s.postcode, s.number_digits
        ORDER BY stage, abs(p.number_value - s.number_value), p.number_value DESC, p.latitude, p.longitude) = 1
), cleaned AS (
    SELECT * REPLACE (if(is_covered, postcode, cep) AS cep, if(is_covered, number_digits, numero) AS numero,
                      if(is_covered, cnpj, NULL) AS cnpj)
    FROM selected
)
SELECT cnpj_basico, cnpj_ordem, cnpj_dv, matriz_filial, nome_fantasia, situacao_cadastral,
       data_situacao_cadastral, motivo_situacao_cadastral, data_inicio_atividades, cnae_principal,
       cnae_secundaria, tipo_logradouro, logradouro, numero, complemento, bairro, cep, uf, municipio,
       ddd1, telefone_1, cnpj,
       coalesce(w.latitude, a.latitude, n.latitude) AS latitude,
       coalesce(w.longitude, a.longitude, n.longitude) AS longitude
FROM cleaned
LEFT JOIN winners w USING (uf, postcode, number_digits)
LEFT JOIN answers a ON a.query_text = if(is_covered, address_text, NULL)
LEFT JOIN answers n ON n.query_text = if(is_covered, name_text, NULL)
