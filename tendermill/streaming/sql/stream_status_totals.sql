SELECT
    coalesce(nullif(estado_proceso, ''), 'Desconocido') AS status_name,
    nullif(moneda, '') AS currency,
    count(*) AS processes,
    sum(cents) AS total_amount
FROM (
    FROM $trimmed_feed
    WHERE kept AND codigo_proceso <> ''
    QUALIFY row_number()
        OVER (PARTITION BY codigo_proceso ORDER BY changed_at DESC, update_id DESC) = 1
)
GROUP BY ALL
