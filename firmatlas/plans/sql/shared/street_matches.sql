-- For each numbered address that the postcode could not place, the nearest number of its street.
WITH missed AS (
    SELECT * FROM geocoded WHERE is_latest AND stage = 'none' AND numero <> ''
), streets AS (
    SELECT m.siafi, m.street AS typed, p.street AS known, CAST(typed <> known AS INT) AS edits
    FROM (SELECT DISTINCT siafi, street FROM missed WHERE street <> '') m
    JOIN (SELECT DISTINCT siafi, street FROM municipal_points WHERE street <> '') p USING (siafi)
    WHERE CASE WHEN levenshtein(typed, known) <= 4 THEN list_bool_or(
        -- DuckDB's own distance counts bytes, so it only narrows the search.
        [left(typed, kept) = left(known, kept)
         AND right(typed, greatest(length(typed), length(known)) - kept - 1)
           = right(known, greatest(length(typed), length(known)) - kept - 1)
         AND abs(length(typed) - length(known)) <= 1
         FOR kept IN range(greatest(length(typed), length(known)))]) END
    QUALIFY row_number() OVER (PARTITION BY m.siafi, typed ORDER BY edits, known) = 1
)
SELECT m.siafi, m.street, m.numero, s.known, s.edits, p.number_value AS matched_number, p.latitude, p.longitude
FROM missed m
JOIN streets s ON s.siafi = m.siafi AND s.typed = m.street
JOIN municipal_points p ON p.siafi = m.siafi AND p.street = s.known
QUALIFY row_number() OVER (
    PARTITION BY m.siafi, m.street, m.numero
    ORDER BY abs(p.number_value - m.number_value), p.number_value DESC, p.latitude, p.longitude) = 1
