SELECT
    (SELECT count(*) FROM staging_procurement) AS staging_rows,
    count(*) AS fact_rows,
    (SELECT count(*) FROM staging_procurement) - count(*) AS row_difference,
    count(*) - count(unit_code) AS orphan_units,
    count(*) - count(modality_name) AS orphan_modalities,
    count(*) - count(status_name) AS orphan_statuses,
    count(DISTINCT process_code) AS unique_process_codes,
    count(*) - count(DISTINCT process_code) AS duplicate_process_codes,
    sum(if(estimated_amount < 0, 1, 0))::BIGINT AS negative_amounts,
    sum(if(estimated_amount = 0, 1, 0))::BIGINT AS zero_amounts,
    sum(if(estimated_amount IS NULL, 1, 0))::BIGINT AS null_amounts,
    sum(if(publication_date IS NULL, 1, 0))::BIGINT AS null_dates,
    min(publication_date) AS first_date,
    max(publication_date) AS last_date,
    count(*) FILTER (currency = 'DOP') AS dop_rows,
    sum(dop) AS dop_total,
    avg(dop) AS dop_mean,
    median(dop::DOUBLE) AS dop_median,
    dop_mean / nullif(dop_median, 0) AS mean_to_median,
    count(DISTINCT unit_key) AS purchasing_units,
    count(DISTINCT modality_key) AS modalities,
    count(DISTINCT status_key) AS process_statuses
FROM $star
