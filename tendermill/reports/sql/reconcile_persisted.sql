SELECT
    codigo_proceso, monto_estimado, moneda, pub_year, pub_month, pub_quarter,
    count(*) FILTER (fresh) AS fresh_rows,
    count(*) FILTER (NOT fresh) AS saved_rows
FROM (
    SELECT * EXCLUDE (about), true AS fresh FROM $staged_export WHERE about.kept
    UNION ALL
    SELECT *, false FROM staging_procurement
)
GROUP BY ALL
HAVING fresh_rows <> saved_rows
