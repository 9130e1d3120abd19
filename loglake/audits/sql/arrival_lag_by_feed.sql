WITH lags AS (
    SELECT regexp_replace(string_split(source_key, '/')[-1], '_\d{8}_\d{6}\.csv$', '') AS feed,
           CAST(floor((epoch_us(landed_at) - epoch_us(timestamp)) / 1e6) AS BIGINT) AS lag
    FROM app_logs
)
SELECT feed,
       count(*) AS row_count,
       count(*) - count(lag) AS untimed_rows,
       count(*) FILTER (lag < 0) AS future_rows,
       count(*) FILTER (lag > 86400) AS late_rows,
       quantile_disc(lag, 0.5) FILTER (lag >= 0) AS median_lag_seconds,
       max(lag) FILTER (lag >= 0) AS max_lag_seconds
FROM lags
GROUP BY feed
