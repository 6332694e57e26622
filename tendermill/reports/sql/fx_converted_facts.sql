SELECT fact_id, currency, publication_date, estimated_amount, rate_date, dop_per_unit, amount_dop
FROM $converted_facts
