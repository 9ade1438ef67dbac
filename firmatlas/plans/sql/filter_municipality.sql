SELECT ibge, cnpj_basico, cnpj_ordem, cnpj_dv, matriz_filial, nome_fantasia, situacao_cadastral,
       data_situacao_cadastral, motivo_situacao_cadastral, data_inicio_atividades, cnae_principal,
       cnae_secundaria, tipo_logradouro, logradouro, numero, complemento, bairro, cep, uf, municipio,
       ddd1, telefone_1
FROM current_branches JOIN municipalities USING (siafi)
WHERE ibge IN (SELECT ibge FROM municipality_requests)
