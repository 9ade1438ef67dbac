WITH selected AS (
    SELECT r.ibge, r.label, r.point_uf, b.* REPLACE (b.postcode AS cep, b.number_digits AS numero)
    FROM current_branches b JOIN served_requests r USING (siafi)
), winners AS (
    SELECT s.ibge, s.postcode, s.number_digits, p.latitude, p.longitude
    FROM selected s JOIN usable_points p ON p.uf = s.point_uf AND p.cod_municipio = s.ibge AND p.postcode = s.postcode
    WHERE s.number_digits <> ''
    QUALIFY row_number() OVER (
        PARTITION BY s.ibge, s.postcode, s.number_digits
        ORDER BY p.house_number <> s.number_digits, abs(p.number_value - s.number_value), p.number_value DESC,
                 p.latitude, p.longitude) = 1
)
SELECT ibge, label, cnpj_basico, cnpj_ordem, cnpj_dv, matriz_filial, nome_fantasia, situacao_cadastral,
       data_situacao_cadastral, motivo_situacao_cadastral, data_inicio_atividades, cnae_principal,
       cnae_secundaria, tipo_logradouro, logradouro, numero, complemento, bairro, cep, uf, municipio,
       ddd1, telefone_1, cnpj,
       coalesce(w.latitude, a.latitude, n.latitude) AS latitude,
       coalesce(w.longitude, a.longitude, n.longitude) AS longitude
FROM selected
LEFT JOIN winners w USING (ibge, postcode, number_digits)
LEFT JOIN answers a ON a.query_text = address_text
LEFT JOIN answers n ON n.query_text = name_text
