WITH ${cleaned_logs},
hours AS (
    SELECT action, floor(epoch_us(timestamp) / 3600e6) AS slot,
           count(*) AS requests, count(*) FILTER (is_error) / count(*) AS error_rate
    FROM timed
    WHERE action IS NOT NULL
    GROUP BY action, slot
)
SELECT this.action, to_timestamp(this.slot * 3600) AS hour_start, this.requests, this.error_rate,
       avg(earlier.error_rate) AS baseline_rate,
       (this.error_rate - baseline_rate) / nullif(stddev_samp(earlier.error_rate), 0) AS z_score
FROM hours AS this
JOIN hours AS earlier
    ON earlier.action = this.action AND earlier.slot BETWEEN this.slot - 168 AND this.slot - 1
WHERE this.requests >= 5
GROUP BY this.action, this.slot, this.requests, this.error_rate
HAVING count(*) >= 24 AND count(DISTINCT earlier.error_rate) > 1 AND z_score > 3
