-- The values of each typed raw column that are not of its kind.
-- uses: raw_value_counts
WITH judged AS (
    SELECT *,
        CASE
            WHEN cell ISNULL THEN true
            WHEN column_name LIKE '%datetime' THEN try_strptime(cell, '%Y-%m-%d %H:%M:%S') NOTNULL
            WHEN column_name SIMILAR TO '.*(id|count|code|type)'
                THEN cell SIMILAR TO '\s*[+-]?\d+\s*' AND try_cast(cell AS INTEGER) NOTNULL
            ELSE cell SIMILAR TO '\s*[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|Infinity|NaN)\s*'
        END AS readable
    FROM raw_value_counts
    WHERE column_name <> 'store_and_fwd_flag'
        AND (table_name, column_name) <> ('gps_trips', 'payment_type')
)
SELECT table_name, column_name, sum(if(cell ISNULL, 0, n))::BIGINT AS filled,
    sum(if(readable, 0, n))::BIGINT AS unreadable,
    min(cell) FILTER (NOT readable) AS first_unreadable, bool_and(readable) AS strict_ok
FROM judged
GROUP BY ALL
