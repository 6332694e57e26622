SELECT
    modality_name,
    date_trunc('month', publication_date)::DATE AS month_start,
    count(*) AS actual_rows
FROM $star
WHERE publication_date >= '2025-07-01' AND modality_name IS NOT NULL
GROUP BY ALL
