-- The quote that counts for each currency and day.
SELECT currency, rate_date, arg_max(dop_per_unit, rate_id) AS dop_per_unit
FROM fx_rates
WHERE currency <> 'DOP' AND rate_date IS NOT NULL AND dop_per_unit > 0
GROUP BY ALL
