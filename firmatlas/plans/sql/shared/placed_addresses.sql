-- The winning candidate of each address.
SELECT siafi, postcode, number_digits, CASE WHEN is_exact THEN 'exact' ELSE 'nearest' END AS stage, latitude, longitude
FROM number_candidates
QUALIFY row_number() OVER (PARTITION BY siafi, postcode, number_digits
                           ORDER BY is_exact DESC, number_gap, matched_number DESC, latitude, longitude) = 1
