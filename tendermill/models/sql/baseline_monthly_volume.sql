-- Each modality's mean over the twelve months before the forecast.
SELECT modality_name, count(*) FILTER (publication_date >= '2024-07-01') / 12 AS mean_rows
FROM $star
WHERE publication_date < '2025-07-01' AND modality_name IS NOT NULL
GROUP BY ALL
