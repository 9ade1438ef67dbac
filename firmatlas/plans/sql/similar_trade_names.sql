WITH named AS (
    SELECT postcode, trade_name,
           list_distinct([trade_name[place:place + 2] FOR place IN range(1, length(trade_name) - 1)]) AS pieces
    FROM (SELECT DISTINCT postcode, trade_name FROM branches WHERE is_latest AND length(trade_name) >= 3)
)
SELECT a.postcode AS cep, a.trade_name AS name_a, b.trade_name AS name_b,
       len(list_intersect(a.pieces, b.pieces)) / len(list_distinct(a.pieces || b.pieces)) AS similarity
FROM named a JOIN named b ON a.postcode = b.postcode AND a.trade_name < b.trade_name
WHERE similarity >= 0.7
