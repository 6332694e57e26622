WITH valued AS (
    SELECT *, amount_dop::DOUBLE / (
        SELECT arg_max(quote.dop_per_unit, quote.rate_date)
        FROM $usable_quotes AS quote
        WHERE quote.currency = 'USD' AND quote.rate_date <= fact.publication_date
    ) AS amount_usd
    FROM $converted_facts AS fact
)
SELECT
    pub_year,
    count(*) AS fact_rows,
    count(*) - count(amount_dop) AS rows_without_dop,
    count(*) - count(amount_usd) AS rows_without_usd,
    sum(estimated_amount) FILTER (currency = 'DOP') AS dop_only_total,
    sum(amount_dop) AS total_in_dop,
    sum(amount_usd) AS total_in_usd
FROM valued
GROUP BY pub_year
