SELECT
    moneda,
    count(*) AS records,
    sum(amount) AS total_amount,
    avg(amount) AS average_amount,
    median(amount) AS median_amount,
    row_number() OVER (ORDER BY records DESC, moneda)::INT AS position
FROM $trimmed_export
WHERE kept
GROUP BY moneda
