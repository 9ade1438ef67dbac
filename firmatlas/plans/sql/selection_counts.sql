SELECT snapshot_month, archive_name, count(*) AS raw_rows, count(*) FILTER (is_active) AS active_rows,
       count(*) FILTER (is_active AND siafi IN (
           SELECT siafi FROM municipalities JOIN municipality_requests USING (ibge))) AS municipality_rows,
       count(*) FILTER (is_active AND cnpj IN (SELECT cnpj FROM listed)) AS listed_rows
FROM branches GROUP BY snapshot_month, archive_name
