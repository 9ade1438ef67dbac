-- Every numbered address of the registry, with every point in its municipality and postcode.
SELECT a.siafi, a.postcode, a.number_digits, a.number_value, p.number_value AS matched_number,
       p.house_number = a.number_digits AS is_exact, abs(p.number_value - a.number_value) AS number_gap,
       p.latitude, p.longitude
FROM (SELECT DISTINCT siafi, postcode, number_digits, number_value FROM branches WHERE number_digits <> '') a
JOIN municipal_points p USING (siafi, postcode)
