-- The valid tax IDs of the user's list.
SELECT regexp_replace(raw_value, '[^0-9]', '', 'g') AS cnpj, left(cnpj, 8) AS root, count(*) AS mentions
FROM cnpj_list WHERE length(cnpj) = 14 GROUP BY ALL
