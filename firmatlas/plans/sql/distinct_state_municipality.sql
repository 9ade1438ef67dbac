SELECT DISTINCT uf, municipio FROM current_branches WHERE uf IS NOT NULL AND municipio IS NOT NULL
