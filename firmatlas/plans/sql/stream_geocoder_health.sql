SELECT to_timestamp(floor(epoch(fetched_at) / 3600) * 3600) AS hour_start, count(*) AS requests,
       count(*) FILTER (outcome = 'http_error') AS http_errors, count(*) FILTER (outcome = 'accepted') AS accepted,
       count(*) FILTER (epoch_us(logged_at) - epoch_us(fetched_at) > 600000000) AS late_rows,
       accepted / requests AS hit_rate
FROM (SELECT DISTINCT * FROM replies) GROUP BY hour_start
