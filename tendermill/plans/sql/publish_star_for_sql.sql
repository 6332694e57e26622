WITH given AS (
    SELECT unit_code, modality_name, status_name, process_code, currency, estimated_amount
    FROM $star
), moments AS (
    SELECT unnest(['before', 'stopped']) AS moment, * FROM given
    UNION ALL
    SELECT
        'after', codigo_unidad_compra, coalesce(nullif(modalidad, ''), 'No especificado'),
        coalesce(estado_proceso, 'Desconocido'), codigo_proceso, moneda, monto_estimado
    FROM staging_procurement
    WHERE codigo_proceso IS NOT NULL AND codigo_unidad_compra IS NOT NULL
)
SELECT
    moment, unit_code, modality_name, status_name,
    count(*) AS fact_rows,
    count(DISTINCT process_code) AS processes,
    sum(estimated_amount) FILTER (currency = 'DOP') AS dop_total
FROM moments
GROUP BY ALL
