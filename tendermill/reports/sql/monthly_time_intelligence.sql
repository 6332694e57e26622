WITH facts AS (
    SELECT modality_name, process_code, dop, date_trunc('month', publication_date)::DATE AS month
    FROM $star
    WHERE modality_name IS NOT NULL AND publication_date IS NOT NULL
), grid AS (
    SELECT
        modality_name,
        unnest((SELECT generate_series(min(month), max(month), INTERVAL 1 MONTH) FROM facts))::DATE
            AS month_start
    FROM (SELECT DISTINCT modality_name FROM facts)
), figures AS (
    SELECT
        modality_name, month_start,
        count(DISTINCT process_code) FILTER (age = 0) AS processes,
        count(DISTINCT process_code) FILTER (age < month(month_start)) AS ytd_processes,
        coalesce(sum(dop) FILTER (age = 0), 0) AS dop_total,
        coalesce(sum(dop) FILTER (age < month(month_start)), 0) AS ytd_dop_total,
        coalesce(sum(dop) FILTER (age < 12), 0) AS rolling_dop_total,
        CASE WHEN month_start - INTERVAL 1 YEAR >= (SELECT min(month) FROM facts)
            THEN coalesce(sum(dop) FILTER (age = 12), 0) END AS prior_year_dop_total
    FROM (
        SELECT grid.*, process_code, dop, date_diff('month', month, month_start) AS age
        FROM grid LEFT JOIN facts ON facts.modality_name = grid.modality_name
            AND month BETWEEN month_start - INTERVAL 1 YEAR AND month_start
    )
    GROUP BY modality_name, month_start
)
SELECT *, (dop_total - prior_year_dop_total)::DOUBLE / nullif(prior_year_dop_total, 0) AS yoy_growth
FROM figures
