-- Each geocoder reply with its outcome, and its coordinates if it is accepted.
WITH parsed AS (
    SELECT *, CASE WHEN json_valid(response_body) THEN response_body END AS body,
           [CASE WHEN json_type(body, path) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                   OR json_extract_string(body, path) SIMILAR TO '[+-]?[0-9]+(\.[0-9]+)?'
                 THEN TRY_CAST(json_extract_string(body, path) AS DOUBLE) END
            FOR path IN ['$[0].lat', '$[0].lon']] AS hit
    FROM geocoder_responses
)
SELECT query_text, response_body, http_status, fetched_at, logged_at,
       CASE WHEN http_status IS DISTINCT FROM 200 THEN 'http_error'
            WHEN json_type(body) = 'ARRAY' AND json_array_length(body) = 0 THEN 'empty'
            WHEN hit[1] IS NULL OR hit[2] IS NULL THEN 'malformed'
            WHEN hit[1] < 0 AND hit[2] < 0 THEN 'accepted'
            ELSE 'rejected' END AS outcome,
       CASE WHEN outcome = 'accepted' THEN hit[1] END AS latitude,
       CASE WHEN outcome = 'accepted' THEN hit[2] END AS longitude
FROM parsed
