WITH flagged AS (
    SELECT snapshot_month, archive_name, cnpj, NOT coalesce(cnpj SIMILAR TO '[0-9]{14}', false) AS bad_cnpj,
           [list_sum([TRY_CAST(cnpj[place] AS INT) * (2 + (size - place) % 8) FOR place IN range(1, size + 1)]) % 11
            FOR size IN [12, 13]] AS remainders,
           NOT bad_cnpj
               AND cnpj[13:14] <> array_to_string([if(r < 2, 0, 11 - r) FOR r IN remainders], '') AS bad_check_digits,
           state IS DISTINCT FROM 'EX'
               AND (postcode IS NULL OR length(postcode) > 8 OR postcode = '00000000') AS bad_postcode,
           state IS DISTINCT FROM 'EX'
               AND NOT EXISTS (SELECT 1 FROM map_rows m WHERE m.siafi = b.siafi AND m.uf = b.state) AS bad_municipality
    FROM branches b
)
SELECT * EXCLUDE (remainders) FROM flagged WHERE bad_cnpj OR bad_check_digits OR bad_postcode OR bad_municipality
