WITH RECURSIVE dense AS (
    SELECT floor(latitude * 256)::BIGINT AS cell_y, floor(longitude * 256)::BIGINT AS cell_x, count(*) AS sites
    FROM sites GROUP BY ALL HAVING count(*) >= 3
), reached AS (
    SELECT cell_y, cell_x, [cell_y, cell_x] AS origin FROM dense
    UNION
    SELECT d.cell_y, d.cell_x, r.origin
    FROM reached r JOIN dense d ON d.cell_y BETWEEN r.cell_y - 1 AND r.cell_y + 1
                               AND d.cell_x BETWEEN r.cell_x - 1 AND r.cell_x + 1
)
SELECT cell_y, cell_x, sites, corner[1] AS district_y, corner[2] AS district_x,
       count(*) OVER (PARTITION BY corner) AS district_cells,
       (sum(sites) OVER (PARTITION BY corner))::BIGINT AS district_sites
FROM dense JOIN (SELECT cell_y, cell_x, min(origin) AS corner FROM reached GROUP BY ALL) USING (cell_y, cell_x)
