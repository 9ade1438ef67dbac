WITH monthly AS (
    SELECT cnpj, snapshot_month, month_number, is_latest,
           [situacao_cadastral, nome_fantasia, padded_municipio, postcode, number_digits] AS facts
    FROM branches JOIN calendar USING (snapshot_month) WHERE cnpj IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY cnpj, snapshot_month
        ORDER BY situacao_cadastral, nome_fantasia, padded_municipio, postcode, number_digits) = 1
), runs AS (
    SELECT *, month_number - row_number() OVER (PARTITION BY cnpj, facts ORDER BY month_number) AS run FROM monthly
)
SELECT cnpj, min(snapshot_month) AS valid_from, max(snapshot_month) AS valid_to,
       (row_number() OVER (PARTITION BY cnpj ORDER BY min(snapshot_month)))::INT AS version_number,
       bool_or(is_latest) AS is_current, facts[1] AS situacao_cadastral, facts[2] AS nome_fantasia,
       facts[3] AS municipio, facts[4] AS cep, facts[5] AS numero
FROM runs GROUP BY cnpj, facts, run
