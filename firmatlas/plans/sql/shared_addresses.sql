SELECT padded_municipio AS municipio, postcode AS cep, street,
       coalesce(nullif(ltrim(number_digits, '0'), ''), '0') AS house_number,
       count(DISTINCT root) AS companies, count(DISTINCT cnpj) AS establishments
FROM current_branches
WHERE cnpj IS NOT NULL AND padded_municipio IS NOT NULL AND postcode IS NOT NULL
  AND number_digits <> '' AND street <> ''
GROUP BY ALL HAVING count(DISTINCT root) >= 3
