SELECT cells_per_degree, floor(latitude * cells_per_degree)::BIGINT AS cell_y,
       floor(longitude * cells_per_degree)::BIGINT AS cell_x,
       count(*) AS sites, count(*) FILTER (is_exact) AS exact_sites, count(DISTINCT root) AS companies
FROM (SELECT *, unnest([1, 16, 256]) AS cells_per_degree FROM sites)
GROUP BY ALL
