-- Every companies row, with its root.
SELECT *, repeat('0', 8 - length(cnpj_basico)) || cnpj_basico AS root,
       snapshot_month = (SELECT max(snapshot_month) FROM companies) AS is_latest
FROM companies
