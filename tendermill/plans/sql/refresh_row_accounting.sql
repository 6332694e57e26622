SELECT
    CASE
        WHEN NOT about.kept THEN 'rejected by cleaning'
        WHEN NOT about.fits THEN 'refused by staging'
        WHEN codigo_proceso IS NULL OR codigo_unidad_compra IS NULL THEN 'refused by the fact'
        ELSE 'loaded'
    END AS outcome,
    CASE
        WHEN about.amount IS NULL THEN 'Null amount'
        WHEN about.amount < 0 THEN 'Negative amount'
        WHEN about.amount >= 1e11 THEN 'Extreme amount (>=100B)'
        WHEN length(codigo_proceso) > 255 THEN 'Text too long: codigo_proceso'
        WHEN length(unidad_compra) > 500 THEN 'Text too long: unidad_compra'
        WHEN length(modalidad) > 255 THEN 'Text too long: modalidad'
        WHEN length(tipo_excepcion) > 500 THEN 'Text too long: tipo_excepcion'
        WHEN length(estado_proceso) > 255 THEN 'Text too long: estado_proceso'
        WHEN length(moneda) > 50 THEN 'Text too long: moneda'
        WHEN length(hora_publicacion) > 50 THEN 'Text too long: hora_publicacion'
        WHEN length(objeto_proceso) > 255 THEN 'Text too long: objeto_proceso'
        WHEN length(decreto_presidencial) > 255 THEN 'Text too long: decreto_presidencial'
        WHEN codigo_proceso IS NULL THEN 'Null process code'
        WHEN codigo_unidad_compra IS NULL THEN 'Null unit code'
    END AS reason,
    count(*) AS records
FROM $staged_export
GROUP BY ALL
