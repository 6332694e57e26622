SELECT
    status_name AS from_status,
    next_status AS to_status,
    count(*) AS transitions,
    count(DISTINCT process_code) AS processes,
    avg(hours) AS mean_hours,
    median(hours) AS median_hours,
    quantile_cont(hours, 0.9) AS p90_hours
FROM (
    SELECT *, date_diff('microsecond', valid_from, valid_to) / 3.6e9 AS hours FROM $status_periods
)
WHERE next_status IS NOT NULL
GROUP BY ALL
