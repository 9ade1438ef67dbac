WITH company AS (
    SELECT root, snapshot_month, razao_social, porte, capital_social FROM owners
    QUALIFY row_number() OVER (PARTITION BY root, snapshot_month ORDER BY razao_social, porte, capital_social) = 1
)
SELECT cnpj, uf,
       CASE WHEN data_inicio_atividades SIMILAR TO '[0-9]{8}' AND data_inicio_atividades >= '1800'
            THEN try(make_date(data_inicio_atividades[1:4]::INT, data_inicio_atividades[5:6]::INT,
                               data_inicio_atividades[7:8]::INT)) END AS opened_on,
       list_sort(list_distinct(
           [lpad(regexp_replace(item, '[^0-9]', '', 'g'), 7, '0')
            FOR item IN string_split(coalesce(cnae_secundaria, ''), ',')
            IF item SIMILAR TO '[\t-\r\x85\pZ]*[0-9]{1,7}[\t-\r\x85\pZ]*'])) AS secondary_activities,
       razao_social, porte,
       CASE WHEN capital_social SIMILAR TO '[0-9]{1,16},[0-9]{2}'
            THEN CAST(replace(capital_social, ',', '.') AS DECIMAL(18, 2)) END AS capital,
       latitude, longitude
FROM geocoded LEFT JOIN company USING (root, snapshot_month)
WHERE is_latest
