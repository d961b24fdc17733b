-- Each dense cell with all the dense cells that can be reached from it.
-- uses: gps_pickup_grid
WITH RECURSIVE dense AS (
    SELECT cell_x, cell_y, pickups FROM gps_pickup_grid
    QUALIFY pickups * count(*) OVER () >= 2 * sum(pickups) OVER ()
), reach AS (
    SELECT cell_x, cell_y, pickups, cell_x AS x, cell_y AS y, pickups AS reached FROM dense
    UNION
    SELECT r.cell_x, r.cell_y, r.pickups, d.cell_x, d.cell_y, d.pickups
    FROM reach r
    JOIN dense d ON d.cell_x BETWEEN r.x - 1 AND r.x + 1 AND d.cell_y BETWEEN r.y - 1 AND r.y + 1
)
SELECT cell_x, cell_y, pickups, min([x, y])[1] AS area_x, min([x, y])[2] AS area_y,
    count(*) AS area_cells, sum(reached)::BIGINT AS area_pickups
FROM reach
GROUP BY ALL
