SELECT cod_municipio, count(*) AS tested, count(*) FILTER (error_m <= 100) AS within_100m, avg(error_m) AS mean_error_m,
       list_sort(list(error_m))[(count(*) + 1) // 2] AS median_error_m,
       list_sort(list(error_m))[(9 * count(*) + 9) // 10] AS p90_error_m
FROM holdout_errors GROUP BY cod_municipio
