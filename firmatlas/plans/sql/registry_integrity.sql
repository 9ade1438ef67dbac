WITH ids AS (
    SELECT snapshot_month, cnpj, count(*) AS copies,
           count(DISTINCT [matriz_filial, nome_fantasia, situacao_cadastral, data_situacao_cadastral,
                           motivo_situacao_cadastral, nome_cidade_exterior, pais, data_inicio_atividades,
                           cnae_principal, cnae_secundaria, tipo_logradouro, logradouro, numero, complemento, bairro,
                           cep, uf, municipio, ddd1, telefone_1, ddd2, telefone_2, ddd_fax, fax, email,
                           situacao_especial, data_situacao_especial]) AS variants
    FROM branches WHERE cnpj IS NOT NULL GROUP BY ALL
), findings AS (
    SELECT snapshot_month, 'establishment' AS finding FROM establishments
    UNION ALL SELECT snapshot_month, 'company' FROM companies
    UNION ALL SELECT snapshot_month, 'repeated ID' FROM ids WHERE copies > 1
    UNION ALL SELECT snapshot_month, 'conflict' FROM ids WHERE variants > 1
    UNION ALL SELECT snapshot_month, 'repeated root' FROM owners GROUP BY snapshot_month, root HAVING count(root) > 1
    UNION ALL SELECT snapshot_month, 'no company'
    FROM (SELECT snapshot_month, root FROM branches EXCEPT SELECT snapshot_month, root FROM owners)
    WHERE root IS NOT NULL
    UNION ALL SELECT snapshot_month, 'no establishment'
    FROM (SELECT snapshot_month, root FROM owners EXCEPT SELECT snapshot_month, root FROM branches)
    WHERE root IS NOT NULL
)
SELECT snapshot_month,
       count(*) FILTER (finding = 'establishment') AS establishment_rows,
       count(*) FILTER (finding = 'company') AS company_rows,
       count(*) FILTER (finding = 'repeated ID') AS repeated_cnpjs,
       count(*) FILTER (finding = 'conflict') AS conflicting_cnpjs,
       count(*) FILTER (finding = 'repeated root') AS repeated_roots,
       count(*) FILTER (finding = 'no company') AS roots_without_company,
       count(*) FILTER (finding = 'no establishment') AS roots_without_establishment
FROM findings GROUP BY snapshot_month
