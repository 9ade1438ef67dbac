-- Every establishments row, with the cleaned forms of its fields beside the raw ones.
SELECT *,
       repeat('0', 8 - length(cnpj_basico)) || cnpj_basico AS root,
       root || repeat('0', 4 - length(cnpj_ordem)) || cnpj_ordem
            || repeat('0', 2 - length(cnpj_dv)) || cnpj_dv AS cnpj,
       regexp_replace(cep, '[^0-9]', '', 'g') AS cep_digits,
       repeat('0', 8 - length(cep_digits)) || cep_digits AS postcode,
       regexp_replace(numero, '[^0-9]', '', 'g') AS number_digits,
       TRY_CAST(number_digits AS DOUBLE) AS number_value,
       upper(regexp_replace(uf, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')) AS state,
       CASE WHEN municipio SIMILAR TO '[0-9]+' THEN TRY_CAST(municipio AS BIGINT) END AS siafi,
       repeat('0', 4 - length(municipio)) || municipio AS padded_municipio,
       CASE WHEN cnae_principal SIMILAR TO '[0-9]{1,7}' THEN left(lpad(cnae_principal, 7, '0'), 2) END AS division,
       trim(regexp_replace(strip_accents(upper(logradouro)), '[\t-\r\x85\pZ]+', ' ', 'g'), ' ') AS street,
       trim(regexp_replace(strip_accents(upper(nome_fantasia)), '[\t-\r\x85\pZ]+', ' ', 'g'), ' ') AS trade_name,
       array_to_string(list_filter(
           [regexp_replace(part, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')
            FOR part IN [tipo_logradouro, logradouro, number_digits, bairro, uf, 'Brasil']],
           lambda part: part <> ''), ' ') AS address_text,
       nullif(regexp_replace(nome_fantasia, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'), '') AS name_text,
       coalesce(situacao_cadastral = '02', false) AS is_active,
       snapshot_month = (SELECT max(snapshot_month) FROM establishments) AS is_latest
FROM establishments
