SELECT
    grouping(status_name) = 1 AS all_statuses,
    grouping(currency) = 1 AS all_currencies,
    status_name, currency,
    count(*) AS records,
    count(DISTINCT process_code) AS processes
FROM $star
GROUP BY CUBE (status_name, currency)
