-- uses: check_results
FROM check_results WHERE starts_with(model, 'gold_dim_')
