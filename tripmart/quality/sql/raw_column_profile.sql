-- uses: raw_value_counts
SELECT table_name, column_name, sum(n)::BIGINT AS row_count,
    sum(if(cell ISNULL, n, 0))::BIGINT AS null_count, count(cell) AS distinct_count,
    max(length(cell))::INTEGER AS max_length,
    first(cell ORDER BY n DESC, cell) FILTER (cell NOTNULL) AS top_value,
    max(if(cell ISNULL, 0, n)) AS top_count
FROM raw_value_counts
GROUP BY ALL
