WITH lookups AS $staging_lookups, as_written AS (
    SELECT coalesce(modalidad, 'No especificado') AS modality_name,
        nullif(tipo_excepcion, '') AS exception_type
    FROM staging_procurement
), unmapped(guard, error_code, unit_code, member_name, exception_type) AS (
    SELECT 'unit', 50001, unit_code, NULL::VARCHAR, NULL::VARCHAR
    FROM lookups ANTI JOIN dim_purchasing_unit USING (unit_code)
    UNION ALL
    SELECT 'modality', 50002, NULL, modality_name, exception_type
    FROM lookups ANTI JOIN dim_modality USING (modality_name, exception_type)
    UNION ALL
    SELECT 'modality_as_written', 50002, NULL, modality_name, exception_type
    FROM as_written ANTI JOIN dim_modality USING (modality_name, exception_type)
    UNION ALL
    SELECT 'status', 50003, NULL, status_name, NULL
    FROM lookups ANTI JOIN dim_process_status USING (status_name)
)
SELECT *, count(*) AS staging_rows FROM unmapped GROUP BY ALL
