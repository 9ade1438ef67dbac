SELECT numero, count(*) AS row_count, number_digits AS digits FROM branches GROUP BY ALL
