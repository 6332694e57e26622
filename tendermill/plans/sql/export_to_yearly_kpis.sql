SELECT
    pub_year,
    count(*) AS fact_rows,
    count(DISTINCT codigo_proceso) AS processes,
    sum(monto_estimado) FILTER (moneda = 'DOP') AS dop_total
FROM $staged_export
WHERE about.kept AND about.fits AND codigo_proceso IS NOT NULL AND codigo_unidad_compra IS NOT NULL
GROUP BY pub_year
