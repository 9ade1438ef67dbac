SELECT query_text, latitude, longitude FROM answers
