-- Each address with the known numbers on either side, and the position in proportion between them.
SELECT siafi, postcode, number_digits, low[1] AS low_number, high[1] AS high_number,
       if(low[1] < high[1], low[2] + (high[2] - low[2]) * (number_value - low[1]) / (high[1] - low[1]),
          coalesce(low[2], high[2])) AS latitude,
       if(low[1] < high[1], low[3] + (high[3] - low[3]) * (number_value - low[1]) / (high[1] - low[1]),
          coalesce(low[3], high[3])) AS longitude
FROM (
    SELECT siafi, postcode, number_digits, number_value,
           first([matched_number, latitude, longitude] ORDER BY matched_number DESC, latitude, longitude)
               FILTER (matched_number <= number_value) AS low,
           first([matched_number, latitude, longitude] ORDER BY matched_number, latitude, longitude)
               FILTER (matched_number >= number_value) AS high
    FROM number_candidates GROUP BY ALL
)
