WITH combined AS (
    SELECT * REPLACE (postcode AS cep, number_digits AS numero) FROM current_branches WHERE state <> 'EX'
    UNION ALL BY NAME
    SELECT * EXCLUDE (cnpj) FROM current_branches WHERE state = 'EX' OR state IS NULL
)
SELECT cnpj_basico, cnpj_ordem, cnpj_dv, matriz_filial, nome_fantasia, situacao_cadastral,
       data_situacao_cadastral, motivo_situacao_cadastral, data_inicio_atividades, cnae_principal,
       cnae_secundaria, tipo_logradouro, logradouro, numero, complemento, bairro, cep, uf, municipio,
       ddd1, telefone_1, cnpj
FROM combined
