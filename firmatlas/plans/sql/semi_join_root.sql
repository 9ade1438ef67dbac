SELECT snapshot_month, cnpj_basico, razao_social, natureza_juridica, qualificacao_responsavel, capital_social, porte,
       ente_federativo
FROM owners WHERE root IN (SELECT root FROM listed)
