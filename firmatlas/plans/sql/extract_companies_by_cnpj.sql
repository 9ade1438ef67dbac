SELECT cnpj_basico, razao_social, natureza_juridica, qualificacao_responsavel, capital_social, porte, ente_federativo
FROM owners WHERE is_latest AND root IN (SELECT root FROM listed)
