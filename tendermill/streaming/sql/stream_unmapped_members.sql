WITH lookups AS (
    SELECT
        about.changed_at AS changed_at,
        codigo_unidad_compra AS unit_code,
        coalesce(modalidad, 'No especificado') AS modality_name,
        coalesce(tipo_excepcion, 'No especificado') AS exception_type,
        coalesce(estado_proceso, 'Desconocido') AS status_name
    FROM $staged_feed
), unmapped(error_code, unit_code, member_name, exception_type, changed_at) AS (
    SELECT 50001, unit_code, NULL::VARCHAR, NULL::VARCHAR, changed_at
    FROM lookups ANTI JOIN dim_purchasing_unit USING (unit_code)
    UNION ALL
    SELECT 50002, NULL, modality_name, exception_type, changed_at
    FROM lookups ANTI JOIN dim_modality USING (modality_name, exception_type)
    UNION ALL
    SELECT 50003, NULL, status_name, NULL, changed_at
    FROM lookups ANTI JOIN dim_process_status USING (status_name)
)
SELECT
    * EXCLUDE (changed_at),
    count(*) AS updates,
    min(changed_at) AS first_changed_at,
    max(changed_at) AS last_changed_at
FROM unmapped
GROUP BY ALL
