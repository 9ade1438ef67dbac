WITH selected AS (
    SELECT *, coalesce(state <> 'EX' AND state IN (SELECT uf FROM address_points), false) AS is_covered
    FROM current_branches
), members AS (
    SELECT DISTINCT uf, state, ibge FROM selected JOIN code_pairs USING (siafi) WHERE is_covered
), pools AS (
    SELECT p.* REPLACE (m.uf AS uf) FROM usable_points p JOIN members m ON p.uf = m.state AND p.cod_municipio = m.ibge
    UNION ALL
    SELECT p.* REPLACE (g.uf AS uf)
    FROM usable_points p JOIN (SELECT DISTINCT uf, state FROM selected WHERE is_covered) g ON p.uf = g.state
    WHERE g.uf NOT IN (SELECT uf FROM members)
), winners AS (
    SELECT s.uf, s.postcode, s.number_digits, p.latitude, p.longitude,
           if(p.house_number = s.number_digits, 'exact', 'nearest') AS stage
    FROM selected s JOIN pools p USING (uf, postcode)
    WHERE s.number_digits <> ''
    QUALIFY row_number() OVER (
        PARTITION BY s.uf, s.postcode, s.number_digits
        ORDER BY stage, abs(p.number_value - s.number_value), p.number_value DESC, p.latitude, p.longitude) = 1
)
SELECT cnpj, uf, municipio, postcode AS cep, number_digits AS numero, coalesce(stage, 'none') AS stage,
       latitude, longitude
FROM selected LEFT JOIN winners USING (uf, postcode, number_digits) WHERE is_covered
UNION ALL
SELECT NULL, uf, municipio, cep, numero, 'skipped', NULL, NULL FROM selected WHERE NOT is_covered
