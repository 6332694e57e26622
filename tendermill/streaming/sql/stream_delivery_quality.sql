WITH windowed AS (
    SELECT *, time_bucket(INTERVAL 6 HOUR, exported_at) - to_hours(unnest([0, 6, 12, 18]))
        AS window_start
    FROM $trimmed_feed
    JOIN (SELECT update_id, count(*) AS copies FROM process_updates GROUP BY ALL) USING (update_id)
)
SELECT
    window_start,
    sum(copies)::BIGINT AS deliveries,
    count(*) AS updates,
    count(*) FILTER (NOT kept) AS rejected,
    count(*) FILTER (exported_at > changed_at + INTERVAL 24 HOUR) AS late,
    (updates - rejected) / updates AS retention,
    rejected * 50 > updates AS alert
FROM windowed
GROUP BY window_start
