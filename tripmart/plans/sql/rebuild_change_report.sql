-- The differences between silver with and without the follow-up deliveries, cell by cell.
-- uses: silver_trips, rebuilt_silver_trips
WITH old_cells AS (
    FROM (SELECT COLUMNS(*)::VARCHAR FROM silver_trips)
    UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS(* EXCLUDE (trip_id))))
), new_cells AS (
    FROM (SELECT COLUMNS(*)::VARCHAR FROM rebuilt_silver_trips)
    UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS(* EXCLUDE (trip_id))))
), changes AS (
    SELECT trip_id, string_agg(name, ',' ORDER BY name) AS names
    FROM (FROM new_cells EXCEPT FROM old_cells)
    GROUP BY trip_id
)
SELECT trip_id, if(o.trip_id IS NULL, 'added', 'changed') AS change_type,
    if(o.trip_id IS NULL, NULL, names) AS changed_columns, n.pickup_datetime,
    o.tip_amount AS old_tip_amount, n.tip_amount AS new_tip_amount
FROM changes JOIN rebuilt_silver_trips n USING (trip_id) LEFT JOIN silver_trips o USING (trip_id)
