-- Usable points under each registry code that the map pairs with their municipality.
SELECT c.siafi, p.* FROM usable_points p JOIN code_pairs c ON c.ibge = p.cod_municipio
