SELECT
    unit_code, process_object, unit_name,
    count(DISTINCT process_code) AS total_processes,
    sum(dop) AS dop_total,
    avg(dop) AS dop_mean,
    median(dop::DOUBLE) AS dop_median,
    count(DISTINCT process_code) FILTER (currency = 'DOP') / total_processes AS dop_share,
    count(DISTINCT process_code) FILTER (is_mipymes) / total_processes AS mipymes_share
FROM $star
WHERE pub_year BETWEEN 2022 AND 2025
    AND modality_name IN ('Pedido Directo Simplificado', 'Cotización Abreviada')
    AND status_name <> 'Anulado'
GROUP BY unit_code, process_object, unit_name
