-- A verdict for each table of the star schema and for all of them.
-- uses: check_results
SELECT ifnull(r.model, 'all') AS model, count(*)::INTEGER AS checks,
    count_if(status = 'pass')::INTEGER AS passed, count_if(status = 'warn')::INTEGER AS warned,
    count_if(status = 'fail')::INTEGER AS failed, sum(failures)::BIGINT AS failures,
    if(failed > 0, 'fail', if(warned > 0, 'warn', 'pass')) AS verdict
FROM check_results r
WHERE r.model <> 'silver_trips_unified'
GROUP BY ROLLUP (r.model)
