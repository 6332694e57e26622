WITH amounts AS (SELECT amount, moneda FROM $trimmed_export WHERE amount >= 0)
SELECT
    amount_limit,
    count(amount) AS kept_rows,
    (SELECT count(*) FROM amounts) - count(amount) AS extreme_rows,
    count(amount) FILTER (moneda = 'DOP') AS dop_rows,
    coalesce(sum(amount) FILTER (moneda = 'DOP'), 0) AS dop_total,
    avg(amount) FILTER (moneda = 'DOP') AS dop_mean,
    median(amount) FILTER (moneda = 'DOP') AS dop_median
FROM (SELECT unnest([1e8, 1e9, 1e10, 1e11, 1e12])::BIGINT AS amount_limit)
LEFT JOIN amounts ON amount < amount_limit
GROUP BY amount_limit
