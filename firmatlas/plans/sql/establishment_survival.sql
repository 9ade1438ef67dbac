WITH chosen AS (
    SELECT division, is_active, last_day((snapshot_month || '-01')::DATE) AS month_end,
           [if(day SIMILAR TO '[0-9]{8}' AND day >= '1800', try_strptime(day, '%Y%m%d')::DATE, NULL)
            FOR day IN [data_inicio_atividades, data_situacao_cadastral]] AS dates,
           if(is_active, month_end, dates[2]) AS ended
    FROM branches
    WHERE is_latest AND cnpj IS NOT NULL AND situacao_cadastral SIMILAR TO '[0-9]{2}'
    QUALIFY row_number() OVER (
        PARTITION BY cnpj ORDER BY NOT is_active, data_inicio_atividades, data_situacao_cadastral, division) = 1
), lives AS (
    SELECT division, is_active, (ended - dates[1]) // 365 AS age FROM chosen WHERE ended BETWEEN dates[1] AND month_end
), years AS (
    SELECT division, age_years::INT AS age_years, count(*) AS at_risk,
           count(*) FILTER (NOT is_active AND age = age_years) AS closures
    FROM (SELECT *, unnest(range(age + 1)) AS age_years FROM lives) GROUP BY ALL
)
SELECT *, product(1 - closures / at_risk) OVER (PARTITION BY division ORDER BY age_years) AS survival FROM years
