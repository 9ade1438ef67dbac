SELECT query_text, count(*) AS responses, max(r.fetched_at) AS last_fetched_at,
       a.latitude, a.longitude, a.fetched_at AS answered_at
FROM geocoder_responses r LEFT JOIN answers a USING (query_text)
GROUP BY ALL
