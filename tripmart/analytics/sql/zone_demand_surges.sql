-- Quarter-hours far above the same ones of the four weeks before and after, joined into runs.
-- uses: gold_fact_trips
WITH slots AS (
    SELECT pu_location_id, count(*) AS n,
        epoch(strptime(datetime_id::VARCHAR, '%Y%m%d%H%M'))::BIGINT // 900 AS slot
    FROM gold_fact_trips
    GROUP BY ALL
), surging AS (
    SELECT s.pu_location_id, s.slot, s.n, ifnull(sum(other.n), 0) / 8 AS usual,
        s.slot - row_number() OVER (PARTITION BY s.pu_location_id ORDER BY s.slot) AS run
    FROM slots s
    LEFT JOIN slots other ON other.pu_location_id = s.pu_location_id
        AND other.slot % 672 = s.slot % 672 AND abs(other.slot - s.slot) BETWEEN 672 AND 4 * 672
    GROUP BY 1, 2, 3
    HAVING s.n >= 3 + 3 * usual
)
SELECT pu_location_id, epoch_ms(min(slot) * 900000) AS surge_start,
    epoch_ms((max(slot) + 1) * 900000) AS surge_end, sum(n)::BIGINT AS trips,
    sum(usual) AS usual_trips, max(n) AS peak_trips,
    epoch_ms(first(slot ORDER BY n DESC, slot) * 900000) AS peak_start
FROM surging
GROUP BY pu_location_id, run
