SELECT state, stage, cnpj, count(*) OVER (PARTITION BY state, stage) AS stratum_size,
       stratum_size / least(stratum_size, 20) AS weight
FROM (SELECT DISTINCT state, stage, cnpj FROM geocoded WHERE is_latest AND cnpj IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY state, stage ORDER BY sha256(cnpj)) <= 20
