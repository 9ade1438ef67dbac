-- Which municipality codes of the two systems belong together.
SELECT DISTINCT siafi, ibge FROM map_rows
