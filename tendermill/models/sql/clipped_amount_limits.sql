WITH RECURSIVE passes AS (
    SELECT moneda, 0 AS pass, list(log10(amount)) AS remaining
    FROM $trimmed_export
    WHERE amount > 0 AND isfinite(amount)
    GROUP BY moneda
    UNION ALL
    SELECT
        moneda, pass + 1, list_filter(remaining, lambda value: abs(value - mean) <= reach) AS inside
    FROM (
        SELECT *, list_avg(remaining) AS mean, 4 * list_stddev_samp(remaining) AS reach FROM passes
    )
    WHERE list_unique(remaining) > 1 AND len(inside) < len(remaining)
), settled AS (
    SELECT
        moneda, max(pass) AS passes, max(len(remaining)) AS amounts,
        arg_max(remaining, pass) AS kept
    FROM passes
    GROUP BY moneda
)
SELECT
    moneda,
    passes AS rounds,
    len(kept) AS kept_rows,
    amounts - len(kept) AS dropped_rows,
    pow(10, list_avg(kept) - reach) AS lower_limit,
    pow(10, list_avg(kept) + reach) AS upper_limit
FROM (SELECT *, if(list_unique(kept) > 1, 4 * list_stddev_samp(kept), NULL) AS reach FROM settled)
