SELECT
    currency,
    count(*) AS process_count,
    sum(estimated_amount) AS total_amount,
    avg(estimated_amount) AS average_amount,
    row_number() OVER (ORDER BY process_count DESC, currency)::INT AS position
FROM fact_procurement
GROUP BY currency
