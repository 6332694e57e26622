SELECT row_number() OVER (ORDER BY codigo_proceso, monto_estimado, moneda)::INT AS position, *
FROM (
    SELECT context.codigo_proceso, context.monto_estimado, context.moneda, removal_reason
    FROM $trimmed_export
    WHERE NOT kept
)
QUALIFY position <= 20
