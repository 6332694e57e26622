SELECT
    moneda, count(*) AS records, row_number() OVER (ORDER BY records DESC, moneda)::INT AS position
FROM raw_processes
GROUP BY moneda
