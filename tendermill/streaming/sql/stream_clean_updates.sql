SELECT
    about.update_id AS update_id,
    about.changed_at AS changed_at,
    * EXCLUDE (about)
        REPLACE (about.unit_text AS codigo_unidad_compra, about.amount AS monto_estimado)
FROM $staged_feed
WHERE about.kept
