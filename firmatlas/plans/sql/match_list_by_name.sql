WITH wanted AS (
    SELECT DISTINCT trim(regexp_replace(strip_accents(upper(company_name)), '[\t-\r\x85\pZ]+', ' ', 'g'), ' ') AS typed
    FROM cnpj_list WHERE length(regexp_replace(raw_value, '[^0-9]', '', 'g')) IS DISTINCT FROM 14 AND typed <> ''
), named AS (
    SELECT root, trim(regexp_replace(strip_accents(upper(razao_social)), '[\t-\r\x85\pZ]+', ' ', 'g'), ' ') AS known
    FROM owners WHERE is_latest AND root IS NOT NULL AND known <> ''
), matched AS (
    SELECT typed, root, CAST(typed <> known AS INT) AS edits
    FROM wanted JOIN named ON length(known) BETWEEN length(typed) - 1 AND length(typed) + 1
    WHERE CASE WHEN levenshtein(typed, known) <= 4 THEN list_bool_or(
        -- DuckDB's own distance counts bytes, so it only narrows the search.
        [left(typed, kept) = left(known, kept)
         AND right(typed, greatest(length(typed), length(known)) - kept - 1)
           = right(known, greatest(length(typed), length(known)) - kept - 1)
         AND abs(length(typed) - length(known)) <= 1
         FOR kept IN range(greatest(length(typed), length(known)))]) END
    QUALIFY edits = min(edits) OVER (PARTITION BY typed)
)
SELECT typed AS list_name, min(root) AS root, min(edits) AS edits, count(DISTINCT root) AS candidates
FROM wanted LEFT JOIN matched USING (typed) GROUP BY typed
