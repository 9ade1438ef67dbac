-- The active rows of every month, placed against their own municipality's points.
SELECT b.* REPLACE (b.postcode AS cep, b.number_digits AS numero),
       coalesce(a.stage, 'none') AS stage, a.latitude, a.longitude,
       abs(a.latitude) <= 90 AND abs(a.longitude) <= 180 AS in_range
FROM branches b LEFT JOIN placed_addresses a USING (siafi, postcode, number_digits)
WHERE b.is_active
