SELECT query_text, fetched_at, outcome, latitude, longitude FROM replies
