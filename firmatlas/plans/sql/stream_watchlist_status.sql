WITH seen AS (
    SELECT cnpj, snapshot_month, bool_or(is_active) AS was_active,
           was_active <> lag(was_active) OVER (PARTITION BY cnpj ORDER BY snapshot_month) AS is_change
    FROM branches WHERE cnpj IN (SELECT cnpj FROM listed) GROUP BY cnpj, snapshot_month
)
SELECT cnpj, count(*) AS months_seen, max(snapshot_month) AS last_month,
       arg_max(was_active, snapshot_month) AS is_active, count(*) FILTER (is_change) AS status_changes,
       max(snapshot_month) FILTER (is_change) AS last_change_month
FROM seen GROUP BY cnpj
