WITH days AS (
    SELECT unit_key, publication_date, count(*) AS day_rows FROM fact_procurement GROUP BY ALL
)
SELECT
    days.*,
    count(*) AS trailing_rows,
    count(DISTINCT process_code) AS trailing_processes,
    coalesce(sum(dop), 0) AS trailing_dop_total
FROM days JOIN $star AS fact ON fact.unit_key = days.unit_key
    AND days.publication_date - fact.publication_date BETWEEN 0 AND 89
GROUP BY ALL
