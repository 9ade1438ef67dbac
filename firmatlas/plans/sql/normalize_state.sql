SELECT uf, count(*) AS row_count, state, state = 'EX' AS is_abroad FROM branches GROUP BY ALL
