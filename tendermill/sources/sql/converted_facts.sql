-- Every fact with the rate in force on its date and its amount in DOP.
WITH quoted AS (
    SELECT fact.*, quote.rate_date,
        if(fact.currency = 'DOP', 1, quote.dop_per_unit)::DECIMAL(18, 6) AS dop_per_unit
    FROM fact_procurement AS fact
    LEFT JOIN $usable_quotes AS quote
        ON fact.currency = quote.currency AND fact.publication_date >= quote.rate_date
    QUALIFY row_number() OVER (PARTITION BY fact_id ORDER BY quote.rate_date DESC) = 1
)
SELECT *, round(estimated_amount::DECIMAL(30, 2) * dop_per_unit, 2)::DECIMAL(38, 2) AS amount_dop
FROM quoted
