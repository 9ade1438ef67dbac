SELECT cep, count(*) AS row_count, postcode FROM branches GROUP BY ALL
