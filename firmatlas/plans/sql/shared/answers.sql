-- The newest accepted reply to each text.
SELECT query_text, latitude, longitude, fetched_at
FROM replies WHERE outcome = 'accepted'
QUALIFY row_number() OVER (PARTITION BY query_text ORDER BY fetched_at DESC, latitude, longitude) = 1
