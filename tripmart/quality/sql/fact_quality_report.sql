-- uses: check_results
FROM check_results WHERE model = 'gold_fact_trips'
