WITH names AS (
    SELECT regexp_extract(object_key, '([^/]+)_(\d{8}_\d{6})\.csv$', ['feed', 'stamp']) AS parts
    FROM landing_listings
),
deliveries AS (
    SELECT DISTINCT parts.feed,
           timezone('UTC', try_strptime(parts.stamp, '%Y%m%d_%H%M%S')) AS gap_end
    FROM names
    WHERE gap_end IS NOT NULL
),
gaps AS (
    SELECT feed, lag(gap_end) OVER (PARTITION BY feed ORDER BY gap_end) AS gap_start, gap_end,
           (epoch_us(gap_end) - epoch_us(gap_start)) // 1000000 AS gap_seconds
    FROM deliveries
)
SELECT *, quantile_disc(gap_seconds, 0.5) OVER (PARTITION BY feed) AS usual_seconds
FROM gaps
QUALIFY gap_seconds > 3 * usual_seconds
