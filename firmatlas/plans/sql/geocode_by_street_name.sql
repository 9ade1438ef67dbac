SELECT cnpj, numero, s.known AS street, s.edits, s.matched_number, s.latitude, s.longitude
FROM geocoded LEFT JOIN street_matches s USING (siafi, street, numero)
WHERE is_latest AND stage = 'none' AND numero <> ''
