SELECT root, count(*) AS listed_branches FROM listed GROUP BY root
