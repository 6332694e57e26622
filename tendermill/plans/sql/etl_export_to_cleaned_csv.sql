SELECT * EXCLUDE (about)
    REPLACE (about.unit_text AS codigo_unidad_compra, about.amount AS monto_estimado)
FROM $staged_export
WHERE about.kept
