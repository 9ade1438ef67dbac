WITH own_points AS (
    SELECT DISTINCT r.ibge, p.postcode, p.house_number
    FROM served_requests r JOIN usable_points p ON p.uf = r.point_uf AND p.cod_municipio = r.ibge
), staged AS (
    SELECT r.ibge,
           EXISTS (SELECT 1 FROM own_points p
                   WHERE p.ibge = r.ibge AND p.postcode = b.postcode AND p.house_number = b.number_digits) AS is_exact,
           EXISTS (SELECT 1 FROM own_points p
                   WHERE p.ibge = r.ibge AND p.postcode = b.postcode AND b.number_digits <> '') AS is_near,
           address_text IN (SELECT query_text FROM answers) OR name_text IN (SELECT query_text FROM answers) AS is_asked
    FROM current_branches b JOIN served_requests r USING (siafi)
), counted AS (
    SELECT r.ibge, count(s.ibge) AS row_count, count(*) FILTER (is_exact) AS after_exact,
           count(*) FILTER (is_near) AS after_nearest, count(*) FILTER (is_near OR is_asked) AS after_fallback,
           (SELECT count(*) FROM address_points p WHERE p.uf = r.point_uf AND p.cod_municipio = r.ibge) AS point_rows,
           (SELECT count(*) FROM own_points p WHERE p.ibge = r.ibge) AS loaded_points
    FROM served_requests r LEFT JOIN staged s ON s.ibge = r.ibge GROUP BY r.ibge, r.point_uf
)
SELECT ibge, point_uf, label,
       CASE WHEN label IS NULL THEN 'unknown_code' WHEN row_count IS NULL THEN 'no_point_file'
            WHEN row_count = 0 THEN 'empty' ELSE 'extracted' END AS status,
       row_count, after_exact, after_nearest, after_fallback, point_rows, loaded_points
FROM (SELECT ibge, min(upper(uf)) AS point_uf FROM municipality_requests GROUP BY ibge)
LEFT JOIN municipalities USING (ibge)
LEFT JOIN counted USING (ibge)
