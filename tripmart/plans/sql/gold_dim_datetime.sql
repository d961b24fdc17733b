-- One row per pickup minute.
-- uses: silver_trips
SELECT strftime(t, '%Y%m%d%H%M')::BIGINT AS datetime_id, t AS pickup_datetime,
    year(t)::INTEGER AS year, quarter(t)::INTEGER AS quarter, month(t)::INTEGER AS month,
    monthname(t) AS month_name, day(t)::INTEGER AS day, hour(t)::INTEGER AS hour,
    minute(t)::INTEGER AS minute, (dayofweek(t) + 1)::INTEGER AS day_of_week,
    dayname(t) AS day_name, isodow(t) >= 6 AS is_weekend,
    hour(t) IN (7, 8, 9, 17, 18, 19) AS is_rush_hour,
    ['madrugada', 'mañana', 'tarde', 'noche'][hour(t) // 6 + 1] AS time_of_day, t::DATE AS date_only
FROM (SELECT DISTINCT time_bucket(INTERVAL 1 MINUTE, pickup_datetime) AS t FROM silver_trips)
