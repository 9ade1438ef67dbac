SELECT if(grouping(state) = 1, 'total', 'state') AS scope, state, count(*) AS total_rows,
       count(*) FILTER (stage = 'exact') AS after_exact,
       count(*) FILTER (stage IN ('exact', 'nearest')) AS after_nearest,
       count(*) FILTER (stage <> 'none') AS after_fallback,
       if(total_rows = 0, 0, 100 * after_fallback / total_rows) AS located_percent
FROM fully_geocoded GROUP BY ROLLUP (state)
