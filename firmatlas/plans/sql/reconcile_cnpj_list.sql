WITH counted AS (
    SELECT l.cnpj, count(b.cnpj) AS registry_rows, count(*) FILTER (b.is_active) AS active_rows,
           l.root IN (SELECT root FROM owners
                      WHERE root IS NOT NULL
                        AND snapshot_month = (SELECT max(snapshot_month) FROM establishments)) AS company_found
    FROM listed l LEFT JOIN (SELECT * FROM branches WHERE is_latest) b ON b.cnpj = l.cnpj
    GROUP BY l.cnpj, l.root
)
SELECT *, CASE WHEN active_rows > 0 THEN 'active'
               WHEN registry_rows > 0 THEN 'not_active'
               WHEN company_found THEN 'company_only'
               ELSE 'unknown' END AS status
FROM counted
