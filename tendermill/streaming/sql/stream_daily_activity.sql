SELECT
    changed_at::DATE AS change_date,
    coalesce(nullif(modalidad, ''), 'No especificado') AS modality_name,
    count(*) AS updates,
    count(DISTINCT nullif(codigo_proceso, '')) AS processes,
    max(amount) FILTER (kept AND moneda = 'DOP') AS largest_dop_amount
FROM $trimmed_feed
GROUP BY ALL
