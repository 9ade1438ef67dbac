SELECT address_text, count(*) AS row_count FROM current_branches GROUP BY address_text
