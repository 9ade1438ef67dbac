-- The months of establishments, numbered and linked to the month before.
SELECT snapshot_month,
       row_number() OVER (ORDER BY snapshot_month) AS month_number,
       lag(snapshot_month) OVER (ORDER BY snapshot_month) AS month_before
FROM (SELECT DISTINCT snapshot_month FROM establishments)
