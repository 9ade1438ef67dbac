WITH settled AS (
    SELECT query_text FROM geocoder_responses WHERE http_status = 200
), waiting AS (
    SELECT CASE WHEN address_text NOT IN (SELECT * FROM settled) THEN address_text
                WHEN name_text NOT IN (SELECT * FROM settled) THEN name_text END AS query_text
    FROM fully_geocoded WHERE stage = 'none'
)
SELECT query_text, count(*) AS waiting_rows,
       (SELECT count(DISTINCT fetched_at) FROM geocoder_responses r
        WHERE r.query_text = w.query_text) AS failed_attempts
FROM waiting w WHERE query_text IS NOT NULL GROUP BY query_text
