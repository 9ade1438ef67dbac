-- The requested municipalities that are known and whose state has points.
SELECT *
FROM (SELECT ibge, min(upper(uf)) AS point_uf FROM municipality_requests GROUP BY ibge)
JOIN municipalities USING (ibge)
WHERE point_uf IN (SELECT uf FROM address_points)
