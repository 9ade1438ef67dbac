WITH earlier AS (
    SELECT r.* REPLACE (c.snapshot_month AS snapshot_month)
    FROM address_records r JOIN calendar c ON c.month_before = r.snapshot_month
), later AS (
    SELECT r.* FROM address_records r JOIN calendar c USING (snapshot_month) WHERE c.month_before IS NOT NULL
)
SELECT snapshot_month, cnpj,
       CASE WHEN o.cnpj IS NULL THEN 'entered' WHEN n.cnpj IS NULL THEN 'left' ELSE 'moved' END AS change_kind,
       o.padded_municipio AS old_municipio, o.postcode AS old_cep, o.number_digits AS old_numero,
       n.padded_municipio AS new_municipio, n.postcode AS new_cep, n.number_digits AS new_numero
FROM earlier o FULL JOIN later n USING (snapshot_month, cnpj)
WHERE change_kind <> 'moved'
   OR [old_municipio, old_cep, old_numero] IS DISTINCT FROM [new_municipio, new_cep, new_numero]
