WITH totals AS (
    SELECT (3 - grouping(state) - grouping(padded_municipio) - grouping(division))::INT AS depth,
           state, padded_municipio AS municipio, division,
           count(*) AS establishment_rows, count(DISTINCT root) AS companies
    FROM current_branches GROUP BY ROLLUP (state, padded_municipio, division) HAVING count(*) > 0
)
SELECT t.*, t.establishment_rows / parent.establishment_rows AS share_of_parent
FROM totals t
LEFT JOIN totals parent ON parent.depth = t.depth - 1
                       AND parent.state IS NOT DISTINCT FROM if(t.depth > 1, t.state, NULL)
                       AND parent.municipio IS NOT DISTINCT FROM if(t.depth > 2, t.municipio, NULL)
