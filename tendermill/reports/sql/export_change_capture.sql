WITH sides AS (
    SELECT
        codigo_proceso,
        is_new,
        count(*) AS records,
        list_sort(list(DISTINCT estado_proceso)) AS statuses,
        list_sort(list(DISTINCT moneda)) AS currencies,
        list_sort(list(DISTINCT monto_estimado)) AS amounts,
        list_sort(list(DISTINCT fecha_publicacion)) AS dates
    FROM (
        SELECT * EXCLUDE (about), true AS is_new FROM $staged_export WHERE about.kept
        UNION ALL
        SELECT *, false FROM staging_procurement
    )
    WHERE codigo_proceso IS NOT NULL
    GROUP BY codigo_proceso, is_new
), compared AS (
    SELECT
        codigo_proceso,
        CASE WHEN stored.records IS NULL THEN 'new' WHEN fresh.records IS NULL THEN 'gone'
            ELSE 'changed' END AS change_type,
        fresh.statuses <> stored.statuses AS status_changed,
        fresh.currencies <> stored.currencies AS currency_changed,
        fresh.amounts <> stored.amounts AS amount_changed,
        fresh.dates <> stored.dates AS date_changed,
        coalesce(fresh.records, 0) AS new_rows,
        coalesce(stored.records, 0) AS old_rows
    FROM (FROM sides WHERE is_new) AS fresh
    FULL JOIN (FROM sides WHERE NOT is_new) AS stored USING (codigo_proceso)
)
FROM compared
WHERE change_type <> 'changed'
    OR status_changed OR currency_changed OR amount_changed OR date_changed
